SELECT raw_gen,
       CASE WHEN upper(trim(raw_gen, ' ')) = 'F' THEN 'Female'
            WHEN upper(trim(raw_gen, ' ')) = 'M' THEN 'Male'
            WHEN raw_gen IS NULL OR trim(raw_gen, ' ') = '' THEN 'N/A'
            ELSE trim(raw_gen, ' ') END AS gender
FROM (SELECT DISTINCT gen AS raw_gen FROM erp_cust_az12) g
