SELECT file_name, line_no, delivered_at, sls_ord_num, sls_prd_key
FROM feed_accepted a
WHERE NOT EXISTS (SELECT 1 FROM silver_products p
                  WHERE upper(rtrim(p.prd_key, ' ')) = upper(rtrim(a.sls_prd_key, ' ')))
