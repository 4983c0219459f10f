SELECT raw_bdate, CASE WHEN raw_bdate > DATE '2025-01-01' THEN NULL ELSE raw_bdate END AS birthdate
FROM (SELECT DISTINCT bdate AS raw_bdate FROM erp_cust_az12 WHERE bdate IS NOT NULL) b
