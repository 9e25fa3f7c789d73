SELECT try_cast(field[1] AS BIGINT) AS prd_id, field[2] AS prd_key, field[3] AS prd_nm,
    try_cast(field[4] AS INTEGER) AS prd_cost, field[5] AS prd_line,
    try_cast(field[6] AS TIMESTAMP) AS prd_start_dt, try_cast(field[7] AS TIMESTAMP) AS prd_end_dt
FROM judged_lines
WHERE feed = 'crm_prd_info' AND reason IS NULL
