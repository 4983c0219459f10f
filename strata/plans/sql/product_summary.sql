SELECT product_key, min(product_number) AS product_number, min(product_name) AS product_name,
       min(category) AS category, min(subcategory) AS subcategory, min(cost) AS cost,
       count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       min(order_date) AS first_sale, max(order_date) AS last_sale,
       CASE WHEN sum(quantity) <> 0 THEN CAST(sum(sales_amount) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) END AS avg_selling_price
FROM fact_wide WHERE product_key IS NOT NULL
GROUP BY product_key
