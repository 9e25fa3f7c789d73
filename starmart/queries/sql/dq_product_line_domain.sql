SELECT 'bronze' AS layer, prd_line, count(*) AS row_count FROM crm_prd_info GROUP BY 2
UNION ALL SELECT 'silver', prd_line, count(*) FROM silver_products GROUP BY 2
