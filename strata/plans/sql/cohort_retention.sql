SELECT c.cohort_month,
       CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS month_offset,
       count(*) AS active_customers, s.cohort_size,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
      FROM fact_wide WHERE customer_key IS NOT NULL AND order_date IS NOT NULL) a
JOIN (SELECT customer_id, min(date_trunc('month', order_date)::DATE) AS cohort_month
      FROM fact_wide WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id) c
  ON a.customer_id = c.customer_id
JOIN (SELECT cohort_month, count(*) AS cohort_size
      FROM (SELECT customer_id, min(date_trunc('month', order_date)::DATE) AS cohort_month
            FROM fact_wide WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id) cc
      GROUP BY cohort_month) s
  ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, month_offset, s.cohort_size
