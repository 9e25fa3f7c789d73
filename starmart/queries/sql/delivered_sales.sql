-- The raw sales lines after all deliveries.
SELECT *
FROM (
    SELECT * FROM crm_sales_details
    UNION ALL BY NAME SELECT * FROM crm_sales_delta WHERE sls_ord_num IS NOT NULL
)
QUALIFY delivered_on IS NOT DISTINCT FROM max(delivered_on) OVER (PARTITION BY sls_ord_num)
