SELECT if(months >= 12 AND amount IS NOT NULL, if(amount > 5000, 'VIP', 'Regular'), 'New')
        AS customer_segment,
    count(customer_key) AS total_customers
FROM (
    SELECT customer_key, sum(sales_amount) AS amount,
        date_diff('month', min(order_date), max(order_date)) AS months
    FROM fact_sales
    GROUP BY ALL
)
GROUP BY ALL
ORDER BY 2 DESC, 1
