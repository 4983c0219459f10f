SELECT 'crm_cust_info' AS table_name, count(*) AS row_count, min(dwh_create_date) AS min_stamp, max(dwh_create_date) AS max_stamp FROM silver_customers
UNION ALL SELECT 'crm_prd_info', count(*), min(dwh_create_date), max(dwh_create_date) FROM silver_products
UNION ALL SELECT 'crm_sales_details', count(*), min(dwh_create_date), max(dwh_create_date) FROM silver_sales
UNION ALL SELECT 'erp_cust_az12', count(*), min(dwh_create_date), max(dwh_create_date) FROM silver_demographics
UNION ALL SELECT 'erp_loc_a101', count(*), min(dwh_create_date), max(dwh_create_date) FROM silver_locations
UNION ALL SELECT 'erp_px_cat_g1v2', count(*), min(dwh_create_date), max(dwh_create_date) FROM silver_categories
