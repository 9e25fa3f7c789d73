SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS line_count,
    sum(sls_sales)::BIGINT AS total_sales, sum(sls_quantity)::BIGINT AS total_quantity,
    count(DISTINCT sls_cust_id) AS total_customers
FROM silver_sales
WHERE sls_order_dt IS NOT NULL
GROUP BY ALL
