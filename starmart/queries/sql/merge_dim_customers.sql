WITH paired AS (
    SELECT wanted.* EXCLUDE (place), stored.customer_key AS stored_key,
        wanted.content IS NOT DISTINCT FROM stored.content AS is_same
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_key) AS place,
            struct_pack(*COLUMNS(* EXCLUDE (customer_key))) AS content
        FROM dim_customers(silver_customers := upsert_customers)
    ) AS wanted
    LEFT JOIN (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_key) AS place,
            struct_pack(*COLUMNS(* EXCLUDE (customer_key))) AS content
        FROM dim_customers
    ) AS stored USING (customer_id, place)
)
SELECT coalesce(
        stored_key,
        (SELECT count(*) FROM dim_customers)
            + row_number() OVER (PARTITION BY stored_key ORDER BY paired.customer_key)
    ) AS customer_key,
    paired.* EXCLUDE (customer_key, content, stored_key, is_same),
    CASE WHEN stored_key IS NULL THEN 'inserted' WHEN is_same THEN 'kept' ELSE 'updated' END
        AS merge_action,
    coalesce(lines, 0) AS fact_rows, coalesce(amount, 0)::BIGINT AS fact_amount
FROM paired
LEFT JOIN (
    SELECT sls_cust_id, count(*) AS lines, sum(sls_sales) AS amount
    FROM silver_sales
    LEFT JOIN dim_products ON product_number = translate(sls_prd_key, '-', '_')
    GROUP BY ALL
) ON sls_cust_id = customer_id
