SELECT check_name, source_rows, target_rows, target_rows - source_rows AS difference
FROM (
    SELECT 'crm_cust_info' AS check_name, (SELECT count(*) FROM crm_cust_info) AS source_rows, (SELECT count(*) FROM silver_customers) AS target_rows
    UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM silver_products)
    UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM silver_sales)
    UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM silver_demographics)
    UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM silver_locations)
    UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM silver_categories)
    UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM silver_customers), (SELECT count(*) FROM dim_customer)
    UNION ALL SELECT 'dim_product', (SELECT count(*) FROM silver_products WHERE prd_end_dt IS NULL), (SELECT count(*) FROM dim_product)
    UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM silver_sales), (SELECT count(*) FROM fact_sales)
) c
