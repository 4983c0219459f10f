SELECT 'marital_status' AS domain, raw_code,
       CASE upper(trim(raw_code, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END AS decoded
FROM (SELECT DISTINCT cst_marital_status AS raw_code FROM crm_cust_info) m
UNION ALL
SELECT 'gender', raw_code,
       CASE upper(trim(raw_code, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END
FROM (SELECT DISTINCT cst_gndr AS raw_code FROM crm_cust_info) g
UNION ALL
SELECT 'product_line', raw_code,
       CASE upper(trim(raw_code, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END
FROM (SELECT DISTINCT prd_line AS raw_code FROM crm_prd_info) l
