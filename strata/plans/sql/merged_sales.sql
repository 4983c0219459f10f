SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price, 'base' AS source
FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM feed_latest l
                  WHERE upper(rtrim(l.sls_ord_num, ' ')) IS NOT DISTINCT FROM upper(rtrim(s.sls_ord_num, ' '))
                    AND upper(rtrim(l.sls_prd_key, ' ')) IS NOT DISTINCT FROM upper(rtrim(s.sls_prd_key, ' ')))
UNION ALL
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price, 'feed'
FROM feed_latest
