SELECT late.* REPLACE (customer_key + (SELECT count(*) FROM dim_customers) AS customer_key),
    coalesce(lines, 0) AS adopted_rows, coalesce(amount, 0)::BIGINT AS adopted_sales
FROM dim_customers(silver_customers := inserted_customers) AS late
LEFT JOIN (
    SELECT sls_cust_id, count(*) AS lines, sum(sls_sales) AS amount
    FROM silver_sales
    LEFT JOIN dim_products ON product_number = translate(sls_prd_key, '-', '_')
    GROUP BY ALL
) ON sls_cust_id = customer_id
