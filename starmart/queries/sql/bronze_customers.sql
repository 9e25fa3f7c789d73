SELECT try_cast(field[1] AS BIGINT) AS cst_id, field[2] AS cst_key,
    field[3] AS cst_firstname, field[4] AS cst_lastname, field[5] AS cst_marital_status,
    field[6] AS cst_gndr, try_cast(field[7] AS DATE) AS cst_create_date
FROM judged_lines
WHERE feed = 'crm_cust_info' AND reason IS NULL
