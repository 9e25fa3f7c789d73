SELECT min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
    (year(last_order_date) - year(first_order_date))::INTEGER AS order_range_years
FROM silver_sales
