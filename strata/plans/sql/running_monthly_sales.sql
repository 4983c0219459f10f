SELECT order_month, total_sales,
       CAST(sum(coalesce(total_sales, 0)) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_sales,
       avg_price,
       avg(avg_price) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS moving_avg_price
FROM (SELECT date_trunc('month', order_date)::DATE AS order_month,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales,
             avg(CAST(price AS DOUBLE)) AS avg_price
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) m
