SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together
FROM (SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product FROM silver_sales WHERE sls_prd_key IS NOT NULL) a
JOIN (SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product FROM silver_sales WHERE sls_prd_key IS NOT NULL) b
  ON a.sls_ord_num = b.sls_ord_num AND a.product < b.product
GROUP BY 1, 2
HAVING count(*) >= 5
