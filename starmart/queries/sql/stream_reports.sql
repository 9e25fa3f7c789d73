SELECT 'report_customers' AS object_name, * FROM report_customers
UNION ALL BY NAME
SELECT 'report_products' AS object_name, * FROM report_products
