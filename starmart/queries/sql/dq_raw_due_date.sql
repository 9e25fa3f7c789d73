SELECT sls_ord_num, sls_prd_key, nullif(line.sls_due_dt, 0) AS sls_due_dt
FROM crm_sales_details AS line
WHERE line.sls_due_dt NOT BETWEEN 19000101 AND 20500101
