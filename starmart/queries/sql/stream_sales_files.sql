SELECT * FROM silver_sales(crm_sales_details := bronze_sales)
