SELECT line.* REPLACE (
    if(line.sls_order_dt BETWEEN 10000000 AND 99999999,
        try_strptime(line.sls_order_dt::VARCHAR, '%Y%m%d')::DATE, NULL) AS sls_order_dt,
    if(line.sls_ship_dt BETWEEN 10000000 AND 99999999,
        try_strptime(line.sls_ship_dt::VARCHAR, '%Y%m%d')::DATE, NULL) AS sls_ship_dt,
    if(line.sls_due_dt BETWEEN 10000000 AND 99999999,
        try_strptime(line.sls_due_dt::VARCHAR, '%Y%m%d')::DATE, NULL) AS sls_due_dt,
    coalesce(line.sls_quantity * abs(line.sls_price::BIGINT),
        if(line.sls_sales > 0, line.sls_sales, NULL)) AS sls_sales,
    if(line.sls_price > 0, line.sls_price,
        line.sls_sales::BIGINT // nullif(line.sls_quantity, 0)) AS sls_price
)
FROM crm_sales_details AS line
