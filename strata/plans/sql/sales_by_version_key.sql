SELECT sls_ord_num AS order_number, version_key, product_id, customer_key, sls_order_dt AS order_date,
       sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount,
       sls_quantity AS quantity, sls_price AS price
FROM silver_sales
LEFT JOIN (
    SELECT prd_id AS product_id, upper(rtrim(prd_key, ' ')) AS number, prd_start_dt AS first_day,
           coalesce(prd_end_dt, DATE '9999-12-31') AS last_day,
           CAST(row_number() OVER (ORDER BY upper(rtrim(prd_key, ' ')) NULLS FIRST, prd_start_dt NULLS FIRST,
                                   prd_id NULLS FIRST, cat NULLS FIRST) AS BIGINT) AS version_key
    FROM silver_products LEFT JOIN silver_categories ON upper(rtrim(cat_id, ' ')) = upper(rtrim(id, ' '))
) versions ON number = upper(rtrim(sls_prd_key, ' ')) AND sls_order_dt BETWEEN first_day AND last_day
LEFT JOIN dim_customer ON customer_id = sls_cust_id
