-- The distinct products of each order, with the number of orders that hold the product.
SELECT *, count(*) OVER (PARTITION BY product) AS orders
FROM (
    SELECT DISTINCT sls_ord_num, translate(sls_prd_key, '-', '_') AS product
    FROM crm_sales_details
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
)
