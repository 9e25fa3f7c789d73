SELECT *, if(check_name LIKE '%domain', 'listed', if(findings = 0, 'passed', 'failed')) AS status
FROM (
    SELECT 'customer_id', count(*) FROM dq_customer_id WHERE layer = 'silver'
    UNION ALL SELECT 'product_id', count(*) FROM dq_product_id WHERE layer = 'silver'
    UNION ALL SELECT 'customer_key_spaces', count(*) FROM dq_customer_key_spaces
    UNION ALL SELECT 'product_name_spaces', count(*) FROM dq_product_name_spaces
    UNION ALL SELECT 'category_spaces', count(*) FROM erp_px_cat_g1v2
        WHERE ' ' IN (cat[1], cat[-1], subcat[1], subcat[-1], maintenance[1], maintenance[-1])
    UNION ALL SELECT 'product_cost', count(*) FROM dq_product_cost WHERE layer = 'silver'
    UNION ALL SELECT 'birthdate_range', count(*) FROM dq_birthdate_range WHERE layer = 'silver'
    UNION ALL SELECT 'product_date_order', count(*) FROM dq_product_date_order
    UNION ALL SELECT 'raw_due_date', count(*) FROM dq_raw_due_date
    UNION ALL SELECT 'sales_date_order', count(*) FROM dq_sales_date_order
    UNION ALL SELECT 'sales_arithmetic', count(*) FROM dq_sales_arithmetic
    UNION ALL SELECT 'marital_domain', count(*) FROM dq_marital_domain WHERE layer = 'silver'
    UNION ALL SELECT 'product_line_domain', count(*) FROM dq_product_line_domain
        WHERE layer = 'silver'
    UNION ALL SELECT 'gender_domain', count(*) FROM dq_gender_domain WHERE layer = 'silver'
    UNION ALL SELECT 'country_domain', count(*) FROM dq_country_domain WHERE layer = 'silver'
    UNION ALL SELECT 'maintenance_domain', count(*)
        FROM (SELECT DISTINCT maintenance FROM erp_px_cat_g1v2)
) AS checks(check_name, findings)
