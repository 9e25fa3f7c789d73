SELECT 'silver' AS layer, step, table_name, status, rows_written, NULL::VARCHAR AS error
FROM load_silver
UNION ALL
SELECT 'gold', (row_number() OVER (ORDER BY object_name))::INTEGER, object_name, 'loaded',
    row_count, NULL
FROM publish_gold
