SELECT customer_segment, age_group,
    count(customer_key) AS total_customers, sum(total_sales)::BIGINT AS total_sales
FROM report_customers
GROUP BY ALL
