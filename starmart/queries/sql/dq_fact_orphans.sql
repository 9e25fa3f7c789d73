SELECT * FROM star_lines WHERE customer_key IS NULL OR product_key IS NULL
