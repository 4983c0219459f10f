SELECT date_trunc('month', order_date)::DATE AS order_month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_id) AS total_customers
FROM fact_wide
WHERE order_date IS NOT NULL
GROUP BY 1
