SELECT customer_key, count(*) AS duplicate_count
FROM dim_customers
GROUP BY ALL
HAVING duplicate_count > 1
