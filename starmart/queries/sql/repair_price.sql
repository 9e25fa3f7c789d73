SELECT raw.*, sls_price AS repaired_price FROM sales_with_raw
