SELECT sls_ord_num, count(*) AS line_count, min(sls_order_dt) AS order_date,
       count(DISTINCT sls_cust_id) AS customer_count,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS product_count
FROM silver_sales GROUP BY sls_ord_num
