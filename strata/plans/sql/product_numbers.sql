SELECT prd_id, prd_key AS raw_key, trim(substring(prd_key, 7), ' ') AS product_number
FROM crm_prd_info
