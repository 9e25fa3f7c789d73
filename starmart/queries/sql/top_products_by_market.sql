SELECT country, order_year,
    (row_number() OVER (
        PARTITION BY country, order_year ORDER BY total_revenue DESC, product_name
    ))::INTEGER AS rank_products,
    product_name, total_revenue, total_revenue / nullif(market_size, 0) AS market_share
FROM (
    SELECT *, sum(total_revenue) OVER (PARTITION BY country, order_year) AS market_size
    FROM (
        SELECT country, year(order_date)::INTEGER AS order_year, product_name,
            sum(sales_amount)::BIGINT AS total_revenue
        FROM star_lines
        WHERE order_date IS NOT NULL AND sales_amount IS NOT NULL
        GROUP BY ALL
    )
)
WHERE product_name IS NOT NULL
QUALIFY rank_products <= 5
