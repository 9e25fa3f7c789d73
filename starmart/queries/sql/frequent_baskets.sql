WITH RECURSIVE
    contents AS (
        SELECT DISTINCT sls_ord_num, cat_id
        FROM crm_sales_details
        JOIN silver_products ON prd_key = translate(sls_prd_key, '-', '_') AND prd_end_dt IS NULL
        WHERE sls_ord_num IS NOT NULL
    ),
    total AS (SELECT count(DISTINCT sls_ord_num) AS baskets FROM contents),
    -- Every frequent set once for each basket that holds it, growing by one id per step.
    held(sls_ord_num, ids) AS (
        SELECT DISTINCT sls_ord_num, []::VARCHAR[] FROM contents
        UNION ALL
        SELECT sls_ord_num, list_append(ids, cat_id)
        FROM held
        JOIN contents USING (sls_ord_num)
        WHERE len(ids) = 0 OR cat_id > ids[-1]
        QUALIFY count(*) OVER (PARTITION BY ids, cat_id) * 1000 >= greatest((FROM total), 10000)
    )
SELECT array_to_string(ids, ',') AS item_set, len(ids)::INTEGER AS set_size,
    count(*) AS basket_count, count(*) / (FROM total) AS support
FROM held
WHERE len(ids) > 0
GROUP BY ids
