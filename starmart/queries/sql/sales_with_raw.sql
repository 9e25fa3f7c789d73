-- Cleansed sales lines, each with the line that it came from.
SELECT * FROM silver_sales(crm_sales_details := sales_keeping_raw)
