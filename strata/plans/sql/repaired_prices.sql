SELECT raw_sales, raw_quantity, raw_price,
       CAST(CASE WHEN raw_price IS NULL OR raw_price = 0 THEN raw_sales // nullif(raw_quantity, 0)
                 WHEN raw_price < 0 THEN abs(raw_price) ELSE raw_price END AS INTEGER) AS price
FROM (SELECT DISTINCT sls_sales AS raw_sales, sls_quantity AS raw_quantity, sls_price AS raw_price
      FROM crm_sales_details) t
