SELECT category, total_sales, 100.0 * total_sales / sum(total_sales) OVER () AS share_pct
FROM (SELECT category, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_wide GROUP BY category) c
