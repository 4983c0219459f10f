SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
       cst_create_date AS valid_from,
       CAST(lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST) - 1 AS DATE) AS valid_to,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST) IS NULL AS is_current
FROM (
    SELECT *, row_number() OVER (PARTITION BY cst_id, cst_create_date
                                 ORDER BY cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
                                          cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST,
                                          cst_gndr DESC NULLS LAST) AS rn,
           max(CASE WHEN cst_create_date IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY cst_id) AS dated
    FROM (SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
                 CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END AS cst_marital_status,
                 CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
                 cst_create_date
          FROM crm_cust_info WHERE cst_id IS NOT NULL) c
) r
WHERE rn = 1 AND (cst_create_date IS NOT NULL OR dated = 0)
