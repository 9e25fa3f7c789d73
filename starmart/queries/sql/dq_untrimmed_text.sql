SELECT *, count(*) AS row_count
FROM (
    SELECT 'crm_cust_info', 'cst_key', cst_key FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM silver_products
    UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
) AS texts(table_name, column_name, found_value)
WHERE found_value LIKE ' %' OR found_value LIKE '% '
GROUP BY ALL
