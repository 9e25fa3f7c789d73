SELECT customer_key, customer_number,
    concat(first_name, ' ', last_name) AS customer_name,
    (2026 - year(birthdate))::INTEGER AS age,
    CASE
        WHEN age < 20 THEN 'Under 20'
        WHEN age < 30 THEN '20-29'
        WHEN age < 40 THEN '30-39'
        WHEN age < 50 THEN '40-49'
        ELSE '50 and above'
    END AS age_group,
    if(months >= 12 AND amount IS NOT NULL, if(amount > 5000, 'VIP', 'Regular'), 'New')
        AS customer_segment,
    latest AS last_order_date,
    date_diff('month', latest, DATE '2026-01-01')::INTEGER AS recency,
    orders AS total_orders, amount AS total_sales, units AS total_quantity,
    products AS total_products, months AS lifespan,
    if(orders = 0, 0, amount // nullif(orders, 0)) AS avg_order_value,
    amount // greatest(months, 1) AS avg_monthly_spend
FROM (
    SELECT customer_key, max(order_date) AS latest,
        date_diff('month', min(order_date), latest)::INTEGER AS months,
        count(DISTINCT order_number) AS orders, count(DISTINCT product_key) AS products,
        sum(sales_amount)::BIGINT AS amount, sum(quantity)::BIGINT AS units
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY customer_key
)
LEFT JOIN dim_customers USING (customer_key)
