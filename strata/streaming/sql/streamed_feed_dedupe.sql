SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price,
       min(delivered_at) AS first_delivered_at,
       min(CASE WHEN delivered_at = first_at THEN file_name END) AS first_file,
       count(*) AS copies
FROM (SELECT *, min(delivered_at) OVER (PARTITION BY sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt,
                                                     sls_due_dt, sls_sales, sls_quantity, sls_price) AS first_at
      FROM feed_accepted) a
GROUP BY sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
