SELECT prd_id, prd_key, replace(trim(substring(prd_key, 1, 5), ' '), '-', '_') AS cat_id
FROM crm_prd_info
