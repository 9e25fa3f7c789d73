SELECT * REPLACE (if(bdate BETWEEN DATE '1925-01-01' AND DATE '2026-01-01', bdate, NULL) AS bdate)
FROM erp_cust_az12
