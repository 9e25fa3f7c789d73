SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT sls_ord_num) FROM order_contents) / (a.orders * b.orders)
        AS lift
FROM order_contents AS a
JOIN order_contents AS b ON a.sls_ord_num = b.sls_ord_num AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING pair_orders >= 3
