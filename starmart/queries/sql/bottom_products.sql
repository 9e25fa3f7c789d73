SELECT * FROM revenue_by_product_name ORDER BY 2 NULLS FIRST, 1 NULLS FIRST LIMIT 5
