-- The raw records of each customer's latest day and delivery.
SELECT * EXCLUDE (is_stored),
    if(NOT is_stored, 'inserted', if(delivered_on IS NULL, 'kept', 'updated')) AS merge_action
FROM (
    SELECT *, bool_or(delivered_on IS NULL) OVER (PARTITION BY cst_id) AS is_stored
    FROM (SELECT * FROM crm_cust_info UNION ALL BY NAME SELECT * FROM crm_cust_delta)
)
QUALIFY rank() OVER (
    PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, delivered_on DESC NULLS LAST
) = 1
