SELECT * FROM silver_sales(crm_sales_details := delivered_sales)
