SELECT (FROM order_line_count) AS order_lines, (FROM order_count) AS total_orders,
    (FROM product_count) AS total_products, (FROM product_name_count) AS product_names
