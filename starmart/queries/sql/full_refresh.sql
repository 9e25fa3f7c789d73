-- A reload leaves nothing of the former content.
SELECT * FROM silver_customers
