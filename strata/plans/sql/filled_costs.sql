SELECT prd_id, prd_cost AS raw_cost, coalesce(prd_cost, 0) AS cost
FROM crm_prd_info
