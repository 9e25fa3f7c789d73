SELECT report_year, from_segment, to_segment, count(*) AS total_customers
FROM (
    SELECT *, lag(to_segment, 1, 'None') OVER (PARTITION BY sls_cust_id ORDER BY report_year)
        AS from_segment
    FROM (
        SELECT report_year, sls_cust_id,
            if(date_diff('month', min(sls_order_dt), max(sls_order_dt)) >= 12
                    AND count(sls_sales) > 0,
                if(sum(sls_sales) > 5000, 'VIP', 'Regular'), 'New') AS to_segment
        FROM (SELECT DISTINCT year(sls_order_dt)::INTEGER AS report_year FROM attributed_sales)
        JOIN attributed_sales ON year(sls_order_dt) <= report_year
        GROUP BY ALL
    )
)
GROUP BY ALL
