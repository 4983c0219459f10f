SELECT p.prd_id, p.cat_id, c.cat AS category, c.subcat AS subcategory, c.maintenance
FROM silver_products p
LEFT JOIN silver_categories c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
