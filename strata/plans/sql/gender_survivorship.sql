SELECT crm_gender, erp_gender,
       CASE WHEN upper(rtrim(crm_gender, ' ')) <> 'N/A' THEN crm_gender ELSE coalesce(erp_gender, 'N/A') END AS gender
FROM (SELECT DISTINCT cst_gndr AS crm_gender, erp_gen AS erp_gender FROM customer_matches) p
