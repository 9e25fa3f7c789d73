SELECT *
FROM (
    SELECT 'exploration', 'order_date_range', count(*), 3 FROM order_date_range
    UNION ALL SELECT 'exploration', 'customer_age_range', count(*), 4 FROM customer_age_range
    UNION ALL SELECT 'exploration', 'key_metrics', count(*), 2 FROM key_metrics
    UNION ALL SELECT 'exploration', 'order_and_product_counts', count(*), 4
        FROM order_and_product_counts
    UNION ALL SELECT 'exploration', 'customers_by_country', count(*), 2 FROM customers_by_country
    UNION ALL SELECT 'exploration', 'customers_by_gender', count(*), 2 FROM customers_by_gender
    UNION ALL SELECT 'exploration', 'products_by_category', count(*), 2 FROM products_by_category
    UNION ALL SELECT 'exploration', 'average_cost_by_category', count(*), 2
        FROM average_cost_by_category
    UNION ALL SELECT 'exploration', 'revenue_by_category', count(*), 2 FROM revenue_by_category
    UNION ALL SELECT 'exploration', 'revenue_by_customer', count(*), 4 FROM revenue_by_customer
    UNION ALL SELECT 'exploration', 'items_sold_by_country', count(*), 2 FROM items_sold_by_country
    UNION ALL SELECT 'exploration', 'top_products', count(*), 3 FROM top_products
    UNION ALL SELECT 'exploration', 'bottom_products', count(*), 2 FROM bottom_products
    UNION ALL SELECT 'analytics', 'monthly_sales_trend', count(*), 5 FROM monthly_sales_trend
    UNION ALL SELECT 'analytics', 'cumulative_sales', count(*), 4 FROM cumulative_sales
    UNION ALL SELECT 'analytics', 'product_yearly_performance', count(*), 9
        FROM product_yearly_performance
    UNION ALL SELECT 'analytics', 'category_share', count(*), 4 FROM category_share
    UNION ALL SELECT 'analytics', 'product_cost_segments', count(*), 2 FROM product_cost_segments
    UNION ALL SELECT 'analytics', 'customer_segments', count(*), 2 FROM customer_segments
) AS results(suite, analysis, row_count, column_count)
