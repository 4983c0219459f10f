SELECT 'dim_customer' AS view_name, (SELECT count(*) FROM dim_customer) AS row_count, 10 AS column_count
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product), 11
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales), 9
