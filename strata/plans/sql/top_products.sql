SELECT * FROM (
    SELECT CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS rank, product_key, product_number,
           product_name, total_sales
    FROM (SELECT product_key, min(product_number) AS product_number, min(product_name) AS product_name,
                 CAST(sum(sales_amount) AS BIGINT) AS total_sales
          FROM fact_wide WHERE product_key IS NOT NULL GROUP BY product_key) p
    WHERE total_sales IS NOT NULL) r
WHERE rank <= 10
