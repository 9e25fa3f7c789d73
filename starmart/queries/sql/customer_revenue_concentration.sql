SELECT *, row_number() OVER ranking AS revenue_rank,
    (sum(total_revenue) OVER ranking)::BIGINT AS running_revenue,
    sum(total_revenue) OVER ranking / sum(total_revenue) OVER () AS running_share
FROM (SELECT sls_cust_id, sum(sls_sales)::BIGINT AS total_revenue FROM silver_sales GROUP BY ALL)
WHERE sls_cust_id IS NOT NULL AND total_revenue > 0
WINDOW ranking AS (ORDER BY total_revenue DESC, sls_cust_id)
