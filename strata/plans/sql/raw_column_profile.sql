SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, count(*) AS row_count,
       count(*) - count(cst_id) AS null_count, count(DISTINCT cst_id) AS distinct_count,
       CAST(NULL AS BIGINT) AS blank_count,
       CAST(NULL AS BIGINT) AS padded_count
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) AS row_count,
       count(*) - count(cst_key) AS null_count, count(DISTINCT cst_key) AS distinct_count,
       count(CASE WHEN trim(cst_key, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(cst_key, ' ') <> '' AND (cst_key LIKE ' %' OR cst_key LIKE '% ') THEN 1 END) AS padded_count
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) AS row_count,
       count(*) - count(cst_firstname) AS null_count, count(DISTINCT cst_firstname) AS distinct_count,
       count(CASE WHEN trim(cst_firstname, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(cst_firstname, ' ') <> '' AND (cst_firstname LIKE ' %' OR cst_firstname LIKE '% ') THEN 1 END) AS padded_count
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) AS row_count,
       count(*) - count(cst_lastname) AS null_count, count(DISTINCT cst_lastname) AS distinct_count,
       count(CASE WHEN trim(cst_lastname, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(cst_lastname, ' ') <> '' AND (cst_lastname LIKE ' %' OR cst_lastname LIKE '% ') THEN 1 END) AS padded_count
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, count(*) AS row_count,
       count(*) - count(cst_marital_status) AS null_count, count(DISTINCT cst_marital_status) AS distinct_count,
       count(CASE WHEN trim(cst_marital_status, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(cst_marital_status, ' ') <> '' AND (cst_marital_status LIKE ' %' OR cst_marital_status LIKE '% ') THEN 1 END) AS padded_count
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) AS row_count,
       count(*) - count(cst_gndr) AS null_count, count(DISTINCT cst_gndr) AS distinct_count,
       count(CASE WHEN trim(cst_gndr, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(cst_gndr, ' ') <> '' AND (cst_gndr LIKE ' %' OR cst_gndr LIKE '% ') THEN 1 END) AS padded_count
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, count(*) AS row_count,
       count(*) - count(cst_create_date) AS null_count, count(DISTINCT cst_create_date) AS distinct_count,
       CAST(NULL AS BIGINT) AS blank_count,
       CAST(NULL AS BIGINT) AS padded_count
FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_id' AS column_name, count(*) AS row_count,
       count(*) - count(prd_id) AS null_count, count(DISTINCT prd_id) AS distinct_count,
       CAST(NULL AS BIGINT) AS blank_count,
       CAST(NULL AS BIGINT) AS padded_count
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) AS row_count,
       count(*) - count(prd_key) AS null_count, count(DISTINCT prd_key) AS distinct_count,
       count(CASE WHEN trim(prd_key, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(prd_key, ' ') <> '' AND (prd_key LIKE ' %' OR prd_key LIKE '% ') THEN 1 END) AS padded_count
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(*) AS row_count,
       count(*) - count(prd_nm) AS null_count, count(DISTINCT prd_nm) AS distinct_count,
       count(CASE WHEN trim(prd_nm, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(prd_nm, ' ') <> '' AND (prd_nm LIKE ' %' OR prd_nm LIKE '% ') THEN 1 END) AS padded_count
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, count(*) AS row_count,
       count(*) - count(prd_cost) AS null_count, count(DISTINCT prd_cost) AS distinct_count,
       CAST(NULL AS BIGINT) AS blank_count,
       CAST(NULL AS BIGINT) AS padded_count
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) AS row_count,
       count(*) - count(prd_line) AS null_count, count(DISTINCT prd_line) AS distinct_count,
       count(CASE WHEN trim(prd_line, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(prd_line, ' ') <> '' AND (prd_line LIKE ' %' OR prd_line LIKE '% ') THEN 1 END) AS padded_count
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, count(*) AS row_count,
       count(*) - count(prd_start_dt) AS null_count, count(DISTINCT prd_start_dt) AS distinct_count,
       CAST(NULL AS BIGINT) AS blank_count,
       CAST(NULL AS BIGINT) AS padded_count
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, count(*) AS row_count,
       count(*) - count(prd_end_dt) AS null_count, count(DISTINCT prd_end_dt) AS distinct_count,
       CAST(NULL AS BIGINT) AS blank_count,
       CAST(NULL AS BIGINT) AS padded_count
FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) AS row_count,
       count(*) - count(sls_ord_num) AS null_count, count(DISTINCT sls_ord_num) AS distinct_count,
       count(CASE WHEN trim(sls_ord_num, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(sls_ord_num, ' ') <> '' AND (sls_ord_num LIKE ' %' OR sls_ord_num LIKE '% ') THEN 1 END) AS padded_count
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) AS row_count,
       count(*) - count(sls_prd_key) AS null_count, count(DISTINCT sls_prd_key) AS distinct_count,
       count(CASE WHEN trim(sls_prd_key, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(sls_prd_key, ' ') <> '' AND (sls_prd_key LIKE ' %' OR sls_prd_key LIKE '% ') THEN 1 END) AS padded_count
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, count(*) AS row_count,
       count(*) - count(sls_cust_id) AS null_count, count(DISTINCT sls_cust_id) AS distinct_count,
       CAST(NULL AS BIGINT) AS blank_count,
       CAST(NULL AS BIGINT) AS padded_count
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, count(*) AS row_count,
       count(*) - count(sls_order_dt) AS null_count, count(DISTINCT sls_order_dt) AS distinct_count,
       CAST(NULL AS BIGINT) AS blank_count,
       CAST(NULL AS BIGINT) AS padded_count
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, count(*) AS row_count,
       count(*) - count(sls_ship_dt) AS null_count, count(DISTINCT sls_ship_dt) AS distinct_count,
       CAST(NULL AS BIGINT) AS blank_count,
       CAST(NULL AS BIGINT) AS padded_count
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, count(*) AS row_count,
       count(*) - count(sls_due_dt) AS null_count, count(DISTINCT sls_due_dt) AS distinct_count,
       CAST(NULL AS BIGINT) AS blank_count,
       CAST(NULL AS BIGINT) AS padded_count
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, count(*) AS row_count,
       count(*) - count(sls_sales) AS null_count, count(DISTINCT sls_sales) AS distinct_count,
       CAST(NULL AS BIGINT) AS blank_count,
       CAST(NULL AS BIGINT) AS padded_count
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, count(*) AS row_count,
       count(*) - count(sls_quantity) AS null_count, count(DISTINCT sls_quantity) AS distinct_count,
       CAST(NULL AS BIGINT) AS blank_count,
       CAST(NULL AS BIGINT) AS padded_count
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_price' AS column_name, count(*) AS row_count,
       count(*) - count(sls_price) AS null_count, count(DISTINCT sls_price) AS distinct_count,
       CAST(NULL AS BIGINT) AS blank_count,
       CAST(NULL AS BIGINT) AS padded_count
FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, count(*) AS row_count,
       count(*) - count(cid) AS null_count, count(DISTINCT cid) AS distinct_count,
       count(CASE WHEN trim(cid, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(cid, ' ') <> '' AND (cid LIKE ' %' OR cid LIKE '% ') THEN 1 END) AS padded_count
FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'bdate' AS column_name, count(*) AS row_count,
       count(*) - count(bdate) AS null_count, count(DISTINCT bdate) AS distinct_count,
       CAST(NULL AS BIGINT) AS blank_count,
       CAST(NULL AS BIGINT) AS padded_count
FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, count(*) AS row_count,
       count(*) - count(gen) AS null_count, count(DISTINCT gen) AS distinct_count,
       count(CASE WHEN trim(gen, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(gen, ' ') <> '' AND (gen LIKE ' %' OR gen LIKE '% ') THEN 1 END) AS padded_count
FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, count(*) AS row_count,
       count(*) - count(cid) AS null_count, count(DISTINCT cid) AS distinct_count,
       count(CASE WHEN trim(cid, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(cid, ' ') <> '' AND (cid LIKE ' %' OR cid LIKE '% ') THEN 1 END) AS padded_count
FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, count(*) AS row_count,
       count(*) - count(cntry) AS null_count, count(DISTINCT cntry) AS distinct_count,
       count(CASE WHEN trim(cntry, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(cntry, ' ') <> '' AND (cntry LIKE ' %' OR cntry LIKE '% ') THEN 1 END) AS padded_count
FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, count(*) AS row_count,
       count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count,
       count(CASE WHEN trim(id, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(id, ' ') <> '' AND (id LIKE ' %' OR id LIKE '% ') THEN 1 END) AS padded_count
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, count(*) AS row_count,
       count(*) - count(cat) AS null_count, count(DISTINCT cat) AS distinct_count,
       count(CASE WHEN trim(cat, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(cat, ' ') <> '' AND (cat LIKE ' %' OR cat LIKE '% ') THEN 1 END) AS padded_count
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, count(*) AS row_count,
       count(*) - count(subcat) AS null_count, count(DISTINCT subcat) AS distinct_count,
       count(CASE WHEN trim(subcat, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(subcat, ' ') <> '' AND (subcat LIKE ' %' OR subcat LIKE '% ') THEN 1 END) AS padded_count
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, count(*) AS row_count,
       count(*) - count(maintenance) AS null_count, count(DISTINCT maintenance) AS distinct_count,
       count(CASE WHEN trim(maintenance, ' ') = '' THEN 1 END) AS blank_count,
       count(CASE WHEN trim(maintenance, ' ') <> '' AND (maintenance LIKE ' %' OR maintenance LIKE '% ') THEN 1 END) AS padded_count
FROM erp_px_cat_g1v2
