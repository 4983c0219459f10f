SELECT raw_value,
       CASE WHEN raw_value = 0 OR length(CAST(raw_value AS VARCHAR)) <> 8 THEN NULL
            ELSE make_date(raw_value // 10000, raw_value // 100 % 100, raw_value % 100) END AS parsed
FROM (SELECT sls_order_dt AS raw_value FROM crm_sales_details
      UNION SELECT sls_ship_dt FROM crm_sales_details
      UNION SELECT sls_due_dt FROM crm_sales_details) v
WHERE raw_value IS NOT NULL
