SELECT cleansed.*, modelled.* EXCLUDE (order_month)
FROM (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS bronze_lines,
        coalesce(sum(raw.sls_sales), 0)::BIGINT AS bronze_amount,
        count(*) FILTER (sls_sales IS DISTINCT FROM raw.sls_sales) AS repaired_lines,
        coalesce(sum(sls_sales), 0)::BIGINT AS silver_amount
    FROM sales_with_raw
    GROUP BY ALL
) AS cleansed
JOIN (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS gold_rows,
        coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount,
        coalesce(sum(sales_amount) FILTER (customer_key IS NULL OR product_key IS NULL), 0)::BIGINT
            AS unmatched_amount
    FROM fact_sales
    GROUP BY ALL
) AS modelled ON cleansed.order_month IS NOT DISTINCT FROM modelled.order_month
