SELECT order_year, country, category,
    grouping(order_year) = 1 AS all_years, grouping(country) = 1 AS all_countries,
    grouping(category) = 1 AS all_categories,
    count(*) AS line_count, sum(sales_amount)::BIGINT AS total_sales,
    sum(quantity)::BIGINT AS total_quantity,
    count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers
FROM (SELECT *, year(order_date)::INTEGER AS order_year FROM star_lines)
GROUP BY CUBE (order_year, country, category)
HAVING line_count > 0
