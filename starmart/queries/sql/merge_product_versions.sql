SELECT * FROM silver_products(crm_prd_info := delivered_products)
