SELECT category, sum(sales_amount)::BIGINT AS total_revenue
FROM star_lines
GROUP BY ALL
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
