SELECT sls_order_dt AS order_date, count(*) AS line_count,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales, CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM feed_latest
WHERE sls_order_dt IS NOT NULL
GROUP BY sls_order_dt
