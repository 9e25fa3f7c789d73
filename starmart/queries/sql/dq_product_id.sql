SELECT layer, prd_id, count(*) AS row_count
FROM (
    SELECT 'bronze' AS layer, prd_id FROM crm_prd_info
    UNION ALL SELECT 'silver', prd_id FROM silver_products
)
GROUP BY ALL
HAVING count(prd_id) <> 1
