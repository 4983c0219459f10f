SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE) AS start_date,
       CASE WHEN prd_end_dt < prd_start_dt
            THEN CAST(CAST(lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' '))
                                                   ORDER BY prd_start_dt NULLS FIRST, prd_id) AS DATE) - 1 AS DATE)
            ELSE CAST(prd_end_dt AS DATE) END AS end_date
FROM crm_prd_info
