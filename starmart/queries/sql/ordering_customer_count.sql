SELECT count(DISTINCT customer_key) AS total_customers_order FROM fact_sales
