SELECT country, category,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS total_orders,
       count(*) AS line_count
FROM fact_wide
GROUP BY country, category
