SELECT * EXCLUDE (raw) REPLACE (raw.sls_sales AS sls_sales, raw.sls_price AS sls_price)
FROM sales_with_raw
