SELECT if(max_errors = 5, 1, 2) AS attempt, step, table_name,
    if(lag(status) OVER (PARTITION BY step ORDER BY max_errors) = 'loaded', 'kept', status)
        AS status,
    rows_loaded, rows_rejected
FROM bronze_outcomes
