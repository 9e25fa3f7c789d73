SELECT 'dim_customers' AS object_name, count(*) AS row_count,
    count(DISTINCT customer_key) AS customer_keys, NULL::BIGINT AS product_keys,
    NULL::BIGINT AS sales_total
FROM dim_customers
UNION ALL
SELECT 'dim_products', count(*), NULL, count(DISTINCT product_key), NULL FROM dim_products
UNION ALL
SELECT 'fact_sales', count(*), count(DISTINCT customer_key), count(DISTINCT product_key),
    sum(sales_amount)::BIGINT
FROM fact_sales
UNION ALL
SELECT 'report_customers', count(*), count(DISTINCT customer_key), NULL, sum(total_sales)::BIGINT
FROM report_customers
UNION ALL
SELECT 'report_products', count(*), NULL, count(DISTINCT product_key), sum(total_sales)::BIGINT
FROM report_products
