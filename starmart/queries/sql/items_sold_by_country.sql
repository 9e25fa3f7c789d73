SELECT country, sum(quantity)::BIGINT AS total_sold_items
FROM star_lines
GROUP BY ALL
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
