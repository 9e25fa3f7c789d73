SELECT field[1] AS cid, try_cast(field[2] AS DATE) AS bdate, field[3] AS gen
FROM judged_lines
WHERE feed = 'erp_cust_az12' AND reason IS NULL
