SELECT * REPLACE (regexp_replace(cid, '(?i)^nas', '') AS cid) FROM erp_cust_az12
