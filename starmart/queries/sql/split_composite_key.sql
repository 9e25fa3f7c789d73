SELECT raw.* REPLACE (translate(raw.prd_key[7:], '-', '_') AS prd_key),
    translate(raw.prd_key[:5], '-', '_') AS cat_id
FROM crm_prd_info AS raw
