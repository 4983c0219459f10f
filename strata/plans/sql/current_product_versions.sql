SELECT prd_id, prd_key, prd_start_dt FROM silver_products WHERE prd_end_dt IS NULL
