SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
    count(*) FILTER (is_old) AS lines_before, count(*) FILTER (NOT is_old) AS lines_after,
    coalesce(sum(sls_sales) FILTER (is_old), 0)::BIGINT AS sales_before,
    coalesce(sum(sls_sales) FILTER (NOT is_old), 0)::BIGINT AS sales_after,
    count(DISTINCT sls_cust_id) FILTER (is_old) AS customers_before,
    count(DISTINCT sls_cust_id) FILTER (NOT is_old) AS customers_after
FROM (
    SELECT *, true AS is_old FROM silver_sales
    UNION ALL BY NAME SELECT *, false AS is_old FROM merge_sales_orders
)
GROUP BY ALL
HAVING [lines_before, sales_before, customers_before] <> [lines_after, sales_after, customers_after]
