SELECT CAST(row_number() OVER (ORDER BY upper(rtrim(product_number, ' ')) NULLS FIRST, valid_from NULLS FIRST,
                               product_id NULLS FIRST, category NULLS FIRST) AS BIGINT) AS version_key, *
FROM (SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, c.cat AS category,
             c.subcat AS subcategory, p.prd_cost AS cost, p.prd_start_dt AS valid_from, p.prd_end_dt AS valid_to,
             p.prd_end_dt IS NULL AS is_current
      FROM silver_products p
      LEFT JOIN silver_categories c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))) v
