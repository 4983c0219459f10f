SELECT category,
       count(CASE WHEN order_date IS NOT NULL AND shipping_date IS NOT NULL THEN 1 END) AS dated_lines,
       avg(CASE WHEN order_date IS NOT NULL AND shipping_date IS NOT NULL THEN CAST(shipping_date - order_date AS DOUBLE) END) AS avg_ship_days,
       CAST(max(CASE WHEN order_date IS NOT NULL AND shipping_date IS NOT NULL THEN shipping_date - order_date END) AS INTEGER) AS max_ship_days,
       count(CASE WHEN shipping_date < order_date THEN 1 END) AS early_lines
FROM fact_wide GROUP BY category
