SELECT regexp_replace(cid, '(?i)^nas', '') AS cid,
    if(bdate BETWEEN DATE '1925-01-01' AND DATE '2026-01-01', bdate, NULL) AS bdate,
    coalesce(
        MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))],
        'n/a'
    ) AS gen
FROM erp_cust_az12
