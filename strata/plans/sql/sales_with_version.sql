SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt AS order_date, p.prd_id, p.cat_id,
       p.prd_cost AS version_cost, p.prd_start_dt AS version_start, p.prd_end_dt AS version_end
FROM silver_sales s
LEFT JOIN silver_products p
  ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
 AND p.prd_start_dt IS NOT NULL AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
