SELECT cst_id, sum(n) AS row_count, count(*) AS distinct_rows,
       sum(CASE WHEN cst_create_date IS NOT NULL THEN n ELSE 0 END) AS dated_rows,
       max(cst_create_date) AS newest_create_date,
       count(CASE WHEN newest IS NULL OR cst_create_date = newest THEN 1 END) > 1 AS newest_tied
FROM (
    SELECT d.*, max(cst_create_date) OVER (PARTITION BY cst_id) AS newest
    FROM (SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
                 count(*) AS n
          FROM crm_cust_info WHERE cst_id IS NOT NULL
          GROUP BY ALL) d
) m
GROUP BY cst_id
HAVING sum(n) > 1
