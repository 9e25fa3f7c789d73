SELECT sls_ord_num, sls_prd_key, sls_cust_id, column_name,
    raw_value::BIGINT AS raw_value, clean_value
FROM sales_with_raw, LATERAL (VALUES
    ('sls_sales', raw.sls_sales, sls_sales, sls_sales IS DISTINCT FROM raw.sls_sales),
    ('sls_price', raw.sls_price, sls_price, sls_price IS DISTINCT FROM raw.sls_price),
    ('sls_order_dt', raw.sls_order_dt, NULL, raw.sls_order_dt IS NOT NULL AND sls_order_dt IS NULL),
    ('sls_ship_dt', raw.sls_ship_dt, NULL, raw.sls_ship_dt IS NOT NULL AND sls_ship_dt IS NULL),
    ('sls_due_dt', raw.sls_due_dt, NULL, raw.sls_due_dt IS NOT NULL AND sls_due_dt IS NULL)
) AS entries(column_name, raw_value, clean_value, is_changed)
WHERE is_changed
