SELECT raw.*, sls_sales AS repaired_amount FROM sales_with_raw
