SELECT cohort_month, date_diff('month', cohort_month, sls_order_dt)::INTEGER AS months_since,
    count(DISTINCT sls_cust_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention, sum(sls_sales)::BIGINT AS total_sales
FROM attributed_sales
JOIN (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT sls_cust_id, date_trunc('month', min(sls_order_dt))::DATE AS cohort_month
        FROM attributed_sales
        GROUP BY ALL
    )
) USING (sls_cust_id)
GROUP BY cohort_month, months_since, cohort_size
