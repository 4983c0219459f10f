SELECT source, cid, right(cid, 5) AS suffix,
       CASE WHEN regexp_full_match(right(cid, 5), '[0-9]+') THEN CAST(right(cid, 5) AS BIGINT) END AS customer_id
FROM (SELECT DISTINCT 'erp_cust_az12' AS source, cid FROM erp_cust_az12
      UNION ALL
      SELECT DISTINCT 'erp_loc_a101', cid FROM erp_loc_a101) codes
