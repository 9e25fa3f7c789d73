-- Cleansed lines that have both a customer and an order date.
SELECT * FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
