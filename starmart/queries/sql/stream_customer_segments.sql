SELECT sls_cust_id, count(*) AS line_count, sum(sls_sales)::BIGINT AS total_spending,
    min(sls_order_dt) AS first_order, max(sls_order_dt) AS last_order,
    date_diff('month', first_order, last_order)::INTEGER AS lifespan,
    if(lifespan >= 12 AND total_spending IS NOT NULL,
        if(total_spending > 5000, 'VIP', 'Regular'), 'New')
        AS customer_segment
FROM silver_sales
WHERE sls_cust_id IS NOT NULL
GROUP BY sls_cust_id
