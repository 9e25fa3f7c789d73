SELECT product_key, count(*) AS duplicate_count
FROM dim_products
GROUP BY ALL
HAVING duplicate_count > 1
