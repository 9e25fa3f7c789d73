SELECT 'bronze' AS layer, cst_marital_status, count(*) AS row_count FROM crm_cust_info GROUP BY 2
UNION ALL SELECT 'silver', cst_marital_status, count(*) FROM silver_customers GROUP BY 2
