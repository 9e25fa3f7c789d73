SELECT * FROM silver_products WHERE prd_nm LIKE ' %' OR prd_nm LIKE '% '
