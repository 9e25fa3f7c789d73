SELECT country, date_trunc('month', order_date)::DATE AS order_month, count(*) AS shipped_lines,
    avg(shipping_date - order_date) AS avg_days,
    quantile_disc(shipping_date - order_date, 0.5)::INTEGER AS median_days,
    quantile_disc(shipping_date - order_date, 0.95)::INTEGER AS p95_days,
    count(*) FILTER (shipping_date > due_date) AS shipped_after_due
FROM star_lines
WHERE shipping_date >= order_date
GROUP BY ALL
