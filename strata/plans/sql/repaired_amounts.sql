SELECT raw_sales, raw_quantity, raw_price,
       CASE WHEN raw_sales IS NULL OR raw_sales <= 0 OR raw_sales <> raw_quantity * abs(raw_price)
            THEN raw_quantity * abs(raw_price) ELSE raw_sales END AS sales_amount
FROM (SELECT DISTINCT sls_sales AS raw_sales, sls_quantity AS raw_quantity, sls_price AS raw_price
      FROM crm_sales_details) t
