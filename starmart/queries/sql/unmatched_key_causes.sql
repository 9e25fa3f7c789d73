SELECT dimension, source_key,
    CASE
        WHEN source_key IS NULL THEN 'missing'
        WHEN is_late THEN 'late'
        WHEN suggested IS NOT NULL THEN 'spelling'
        ELSE 'unknown'
    END AS cause,
    if(cause = 'spelling', suggested, NULL) AS suggested_number,
    count(*) AS line_count, coalesce(sum(sls_sales), 0)::BIGINT AS sales_total
FROM (
    SELECT 'customer' AS dimension, sls_cust_id::VARCHAR AS source_key, sls_sales,
        sls_cust_id IN (SELECT cst_id FROM upsert_customers) AS is_late, NULL AS suggested
    FROM silver_sales
    ANTI JOIN silver_customers ON cst_id = sls_cust_id
    UNION ALL
    SELECT 'product', sls_prd_key, sls_sales,
        sold IN (SELECT prd_key FROM merge_product_versions WHERE prd_end_dt IS NULL), suggested
    FROM (SELECT *, translate(sls_prd_key, '-', '_') AS sold FROM silver_sales)
    ANTI JOIN silver_products ON prd_key = sold AND prd_end_dt IS NULL
    LEFT JOIN (
        SELECT min(prd_key) AS suggested, translate(
            trim(prd_key, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS loose_key
        FROM silver_products
        WHERE prd_end_dt IS NULL
        GROUP BY ALL
    ) ON loose_key = translate(
        trim(sold, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    )
)
GROUP BY dimension, source_key, is_late, suggested
