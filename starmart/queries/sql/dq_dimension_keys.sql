SELECT *, count(*) AS duplicate_count
FROM (
    SELECT 'dim_customers', 'customer_key', customer_key::VARCHAR FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'customer_id', customer_id::VARCHAR FROM dim_customers
    UNION ALL SELECT 'dim_products', 'product_key', product_key::VARCHAR FROM dim_products
    UNION ALL SELECT 'dim_products', 'product_number', product_number FROM dim_products
) AS dimension_keys(object_name, column_name, key_value)
GROUP BY ALL
HAVING duplicate_count > 1
