SELECT 'bronze' AS layer, gen, count(*) AS row_count FROM erp_cust_az12 GROUP BY 2
UNION ALL SELECT 'silver', gen, count(*) FROM silver_demographics GROUP BY 2
