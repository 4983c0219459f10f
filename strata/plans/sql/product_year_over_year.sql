SELECT y.product_key, y.order_year, y.product_name, y.current_sales,
       p.current_sales AS prev_year_sales,
       y.current_sales - p.current_sales AS diff_prev,
       avg(CAST(y.current_sales AS DOUBLE)) OVER (PARTITION BY y.product_key) AS avg_sales,
       CAST(y.current_sales AS DOUBLE) - avg(CAST(y.current_sales AS DOUBLE)) OVER (PARTITION BY y.product_key) AS diff_avg
FROM (SELECT product_key, CAST(year(order_date) AS INTEGER) AS order_year, min(product_name) AS product_name,
             CAST(sum(sales_amount) AS BIGINT) AS current_sales
      FROM fact_wide WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2) y
LEFT JOIN (SELECT product_key, CAST(year(order_date) AS INTEGER) AS order_year,
                  CAST(sum(sales_amount) AS BIGINT) AS current_sales
           FROM fact_wide WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2) p
  ON p.product_key = y.product_key AND p.order_year = y.order_year - 1
