SELECT f.*, c.customer_key AS dim_customer_key, c.customer_id, c.customer_number, c.first_name, c.last_name,
       c.country, c.marital_status, c.gender, c.birthdate, c.create_date,
       p.product_key AS dim_product_key, p.product_id, p.product_number, p.product_name, p.category_id,
       p.category, p.subcategory, p.cost, p.product_line, p.maintenance, p.start_date
FROM fact_sales f
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_product p ON f.product_key = p.product_key
WHERE c.customer_key IS NULL OR p.product_key IS NULL
