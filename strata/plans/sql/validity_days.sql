SELECT prd_id, CAST(prd_start_dt AS DATE) AS start_date, CAST(prd_end_dt AS DATE) AS end_date
FROM crm_prd_info
