SELECT layer, column_name, found_value, row_count
FROM (
    SELECT 'cst_marital_status', * FROM dq_marital_domain
    UNION ALL SELECT 'prd_line', * FROM dq_product_line_domain
    UNION ALL SELECT 'gen', * FROM dq_gender_domain
    UNION ALL SELECT 'cntry', * FROM dq_country_domain
    UNION ALL SELECT 'maintenance', 'bronze', maintenance, count(*) FROM erp_px_cat_g1v2 GROUP BY 3
    UNION ALL SELECT 'maintenance', 'silver', maintenance, count(*) FROM erp_px_cat_g1v2 GROUP BY 3
) AS listings(column_name, layer, found_value, row_count)
ORDER BY 1, 2, 3 NULLS FIRST
