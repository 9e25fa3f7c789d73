SELECT * FROM silver_customers(crm_cust_info := delivered_customers)
