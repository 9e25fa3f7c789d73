SELECT check_name, object_name, row_count AS rows_checked, findings,
    if(findings = 0, 'passed', 'failed') AS status
FROM (
    SELECT column_name || '_unique', checked.object_name, count(duplicate_count)
    FROM (VALUES
        ('dim_customers', 'customer_key'), ('dim_customers', 'customer_id'),
        ('dim_products', 'product_key'), ('dim_products', 'product_number')
    ) AS checked(object_name, column_name)
    LEFT JOIN dq_dimension_keys USING (column_name)
    GROUP BY ALL
    UNION ALL SELECT 'fact_orphans', 'fact_sales', count(*) FROM dq_fact_orphans
    UNION ALL SELECT 'fact_extra_rows', 'fact_sales',
        count(*) - (SELECT count(*) FROM crm_sales_details) FROM fact_sales
) AS checks(check_name, object_name, findings)
JOIN publish_gold USING (object_name)
