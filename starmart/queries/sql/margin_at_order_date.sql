SELECT product_number, year(sls_order_dt)::INTEGER AS order_year, count(*) AS line_count,
    count(*) FILTER (is_costed) AS costed_lines,
    coalesce(sum(sls_sales) FILTER (is_costed), 0)::BIGINT AS revenue,
    coalesce(sum(sls_quantity::BIGINT * unit_cost) FILTER (is_costed), 0)::BIGINT AS total_cost,
    revenue - total_cost AS margin
FROM (
    SELECT *,
        unit_cost IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AS is_costed
    FROM (
        SELECT *, (
            SELECT prd_cost
            FROM silver_products
            WHERE prd_key = product_number
                AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, sls_order_dt)
            ORDER BY prd_start_dt DESC, prd_cost DESC
            LIMIT 1
        ) AS unit_cost
        FROM (SELECT *, translate(sls_prd_key, '-', '_') AS product_number FROM silver_sales)
        WHERE sls_order_dt IS NOT NULL
    )
)
GROUP BY 1, 2
