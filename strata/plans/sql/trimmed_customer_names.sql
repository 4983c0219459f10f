SELECT cst_id, cst_firstname AS raw_firstname, trim(cst_firstname, ' ') AS first_name,
       cst_lastname AS raw_lastname, trim(cst_lastname, ' ') AS last_name
FROM crm_cust_info
