SELECT 'Total Sales' AS measure_name, total_sales AS measure_value FROM total_sales
UNION ALL SELECT 'Total Quantity', * FROM total_quantity
UNION ALL SELECT 'Average Price', * FROM average_price
UNION ALL SELECT 'Total No Orders', * FROM order_count
UNION ALL SELECT 'Total No Products', * FROM product_count
UNION ALL SELECT 'Total No Customers', * FROM customer_count
UNION ALL SELECT 'Total No Customers With Orders', * FROM ordering_customer_count
