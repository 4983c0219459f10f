SELECT raw_country,
       CASE WHEN raw_country IS NULL OR trim(raw_country, ' ') = '' THEN 'N/A'
            WHEN upper(trim(raw_country, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(raw_country, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE raw_country END AS country
FROM (SELECT DISTINCT cntry AS raw_country FROM erp_loc_a101) c
