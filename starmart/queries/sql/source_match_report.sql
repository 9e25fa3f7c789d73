SELECT customer_number,
    count(*) FILTER (origin = 'crm') AS crm_rows,
    count(*) FILTER (origin = 'demographics') AS demographic_rows,
    count(*) FILTER (origin = 'locations') AS location_rows,
    count(DISTINCT nullif(gender, 'n/a')) = 2 AS gender_conflict
FROM (
    SELECT 'crm', cst_key, cst_gndr FROM silver_customers
    UNION ALL SELECT 'demographics', cid, gen FROM silver_demographics
    UNION ALL SELECT 'locations', cid, NULL FROM silver_locations
) AS mentions(origin, customer_number, gender)
WHERE customer_number IS NOT NULL
GROUP BY ALL
HAVING [crm_rows, demographic_rows, location_rows] <> [1, 1, 1] OR gender_conflict
