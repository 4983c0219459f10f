SELECT cst_id, CAST(row_number() OVER (ORDER BY cst_id) AS BIGINT) AS customer_key
FROM silver_customers
