SELECT make_date(order_year, 1, 1) AS order_date, amount::BIGINT AS total_sales,
    (sum(amount) OVER so_far)::BIGINT AS running_total_sales,
    (sum(mean_price) OVER so_far)::BIGINT AS moving_average_price
FROM (
    SELECT year(order_date) AS order_year, sum(sales_amount) AS amount,
        sum(price) // nullif(count(price), 0) AS mean_price
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (ORDER BY order_year)
