SELECT field[1] AS id, field[2] AS cat, field[3] AS subcat, field[4] AS maintenance
FROM judged_lines
WHERE feed = 'erp_px_cat_g1v2' AND reason IS NULL
