SELECT 'bronze' AS layer, cntry, count(*) AS row_count FROM erp_loc_a101 GROUP BY 2
UNION ALL SELECT 'silver', cntry, count(*) FROM silver_locations GROUP BY 2
ORDER BY 1, 2 NULLS FIRST
