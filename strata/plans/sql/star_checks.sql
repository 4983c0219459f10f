SELECT 'customer_unique' AS check_name, count(*) AS rows_checked, count(*) FILTER (n > 1) AS rows_failed
FROM (SELECT count(*) OVER (PARTITION BY customer_id) AS n FROM dim_customer)
UNION ALL
SELECT 'product_unique', count(*), count(*) FILTER (n > 1 AND product_number IS NOT NULL)
FROM (SELECT product_number, count(*) OVER (PARTITION BY upper(rtrim(product_number, ' '))) AS n FROM dim_product)
UNION ALL
SELECT 'customer_known', count(*), count(*) FILTER (customer_key IS NULL) FROM fact_sales
UNION ALL
SELECT 'product_known', count(*), count(*) FILTER (product_key IS NULL) FROM fact_sales
UNION ALL
SELECT 'amount', count(*), count(*) - count(*) FILTER (sales_amount = CAST(quantity AS BIGINT) * price) FROM fact_sales
UNION ALL
SELECT 'order_date', count(*), count(*) FILTER (order_date IS NULL) FROM fact_sales
UNION ALL
SELECT 'date_sequence', count(*), count(*) FILTER (order_date > shipping_date OR order_date > due_date) FROM fact_sales
