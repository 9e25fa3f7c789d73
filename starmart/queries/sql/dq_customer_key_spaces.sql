SELECT * FROM silver_customers WHERE cst_key LIKE ' %' OR cst_key LIKE '% '
