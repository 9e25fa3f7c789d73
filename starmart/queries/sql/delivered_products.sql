-- The raw product history after all deliveries.
SELECT *
FROM (
    SELECT * FROM crm_prd_info
    UNION ALL BY NAME SELECT * FROM crm_prd_delta WHERE prd_id IS NOT NULL
)
QUALIFY delivered_on IS NOT DISTINCT FROM max(delivered_on) OVER (PARTITION BY prd_id)
