SELECT DISTINCT category, order_date,
    coalesce(sum(sales_amount) OVER (PARTITION BY category, order_date), 0)::BIGINT AS day_sales,
    coalesce(sum(sales_amount) OVER thirty_days, 0)::BIGINT AS sales_30d,
    coalesce(sum(sales_amount) OVER year_to_date, 0)::BIGINT AS sales_ytd,
    avg(price) OVER thirty_days AS avg_price_30d
FROM star_lines
WHERE order_date IS NOT NULL
WINDOW thirty_days AS (PARTITION BY category ORDER BY order_date RANGE INTERVAL 29 DAYS PRECEDING),
    year_to_date AS (PARTITION BY category, year(order_date) ORDER BY order_date)
