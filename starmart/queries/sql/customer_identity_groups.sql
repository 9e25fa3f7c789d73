WITH RECURSIVE
    holders AS (
        SELECT DISTINCT cst_id, nullif(upper(trim(cst_key, ' ')), '') AS number
        FROM crm_cust_info
        WHERE cst_id IS NOT NULL
    ),
    spokes AS (
        SELECT cst_id, min(cst_id) OVER (PARTITION BY number) AS first_id
        FROM holders
        WHERE number IS NOT NULL
    ),
    links(one, other) AS (SELECT * FROM spokes UNION SELECT first_id, cst_id FROM spokes),
    -- Everything that can be reached from an id that has no smaller neighbour.
    reached(start_id, cst_id) AS (
        SELECT cst_id, cst_id
        FROM holders
        WHERE cst_id NOT IN (SELECT one FROM links WHERE other < one)
        UNION
        SELECT start_id, other FROM reached JOIN links ON one = cst_id
    )
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT cst_id, min(start_id) AS group_id FROM reached GROUP BY ALL)
