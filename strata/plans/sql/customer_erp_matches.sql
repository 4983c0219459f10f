SELECT cst_id, demo_cid, bdate AS birthdate, erp_gen AS erp_gender, loc_cid, cntry AS country
FROM customer_matches
