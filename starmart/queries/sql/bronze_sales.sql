SELECT field[1] AS sls_ord_num, field[2] AS sls_prd_key,
    try_cast(field[3] AS BIGINT) AS sls_cust_id,
    try_cast(field[4] AS INTEGER) AS sls_order_dt,
    try_cast(field[5] AS INTEGER) AS sls_ship_dt,
    try_cast(field[6] AS INTEGER) AS sls_due_dt,
    try_cast(field[7] AS INTEGER) AS sls_sales,
    try_cast(field[8] AS INTEGER) AS sls_quantity,
    try_cast(field[9] AS INTEGER) AS sls_price
FROM judged_lines
WHERE feed = 'crm_sales_details' AND reason IS NULL
