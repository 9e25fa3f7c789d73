SELECT product_key, product_number, product_name, category, subcategory, cost,
    orders AS total_orders, amount AS total_sales,
    if(amount >= 10000, if(amount > 50000, 'High-Performers', 'Mid-Range'), 'Low-Performers')
        AS products_revenue,
    units AS total_quantity, customers AS total_customers, latest AS last_sale_date,
    months AS lifespan,
    date_diff('month', latest, DATE '2026-01-01')::INTEGER AS recency,
    round(unit_price::DECIMAL(28, 10), 1)::DOUBLE AS avg_selling_price,
    if(orders = 0, 0, amount // nullif(orders, 0)) AS avg_order_revenue,
    if(months = 0, 0, amount // nullif(months, 0)) AS avg_monthly_revenue
FROM (
    SELECT product_key, max(order_date) AS latest,
        date_diff('month', min(order_date), latest)::INTEGER AS months,
        count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
        sum(sales_amount)::BIGINT AS amount, sum(quantity)::BIGINT AS units,
        favg(sales_amount / nullif(quantity, 0)) AS unit_price
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY product_key
)
LEFT JOIN dim_products USING (product_key)
