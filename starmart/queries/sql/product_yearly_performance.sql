SELECT order_year, product_name, current_sales, avg_sales, current_sales - avg_sales AS diff_avg,
    CASE WHEN diff_avg > 0 THEN 'Above Avg' WHEN diff_avg < 0 THEN 'Below Avg' ELSE 'Avg' END
        AS avg_change,
    prev_sales, current_sales - prev_sales AS diff_prev,
    CASE WHEN diff_prev > 0 THEN 'Increase' WHEN diff_prev < 0 THEN 'Decrease' ELSE 'No Change' END
        AS prev_change
FROM (
    SELECT *,
        (sum(current_sales) OVER product // nullif(count(current_sales) OVER product, 0))::BIGINT
            AS avg_sales,
        lag(current_sales) OVER (product ORDER BY order_year) AS prev_sales
    FROM (
        SELECT year(order_date)::INTEGER AS order_year, product_name,
            sum(sales_amount)::BIGINT AS current_sales
        FROM star_lines
        WHERE order_date IS NOT NULL
        GROUP BY ALL
    )
    WINDOW product AS (PARTITION BY product_name)
)
