SELECT *, line AS raw FROM crm_sales_details AS line
