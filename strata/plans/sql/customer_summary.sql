SELECT customer_id, customer_number, customer_name,
       CAST(CASE WHEN birthdate IS NULL THEN NULL
                 ELSE 2025 - year(birthdate) - CASE WHEN month(birthdate) > 1 OR day(birthdate) > 1 THEN 1 ELSE 0 END
            END AS INTEGER) AS age,
       total_orders, total_sales, total_quantity, total_products, first_order, last_order,
       CAST((year(last_order) * 12 + month(last_order)) - (year(first_order) * 12 + month(first_order)) AS INTEGER) AS lifespan_months,
       CAST((2025 * 12 + 1) - (year(last_order) * 12 + month(last_order)) AS INTEGER) AS recency_months,
       CAST(total_sales AS DOUBLE) / total_orders AS avg_order_value
FROM (
    SELECT customer_id, min(customer_number) AS customer_number,
           min(first_name || ' ' || last_name) AS customer_name,
           min(birthdate) AS birthdate,
           count(DISTINCT order_number) AS total_orders,
           CAST(sum(sales_amount) AS BIGINT) AS total_sales,
           CAST(sum(quantity) AS BIGINT) AS total_quantity,
           count(DISTINCT product_key) AS total_products,
           min(order_date) AS first_order, max(order_date) AS last_order
    FROM fact_wide WHERE customer_key IS NOT NULL
    GROUP BY customer_id) per
