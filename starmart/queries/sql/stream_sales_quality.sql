SELECT sls_order_dt AS order_date, count(*) AS line_count,
    count(*) FILTER (bad_due) AS bad_due_date, count(*) FILTER (bad_order) AS bad_date_order,
    count(*) FILTER (bad_figures) AS bad_arithmetic,
    count(*) FILTER (bad_due OR bad_order OR bad_figures) AS bad_lines
FROM (
    SELECT sls_order_dt, raw.sls_due_dt NOT BETWEEN 19000101 AND 20500101 AS bad_due,
        sls_order_dt > least(sls_ship_dt, sls_due_dt) AS bad_order,
        (least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity * sls_price)
            IS NOT TRUE AS bad_figures
    FROM sales_with_raw
)
GROUP BY ALL
