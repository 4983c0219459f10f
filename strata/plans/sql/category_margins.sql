SELECT order_year, category, revenue, uncosted_revenue, cost, revenue - uncosted_revenue - cost AS margin,
       100.0 * (revenue - uncosted_revenue - cost) / nullif(revenue - uncosted_revenue, 0) AS margin_pct
FROM (
    SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, category,
           CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue,
           CAST(coalesce(sum(sls_sales) FILTER (prd_id IS NULL OR sls_quantity IS NULL), 0) AS BIGINT) AS uncosted_revenue,
           CAST(coalesce(sum(CAST(sls_quantity AS BIGINT) * prd_cost), 0) AS BIGINT) AS cost
    FROM (
        SELECT line.sls_order_dt, line.sls_sales, line.sls_quantity, p.prd_id, p.prd_cost, p.cat_id
        FROM (SELECT *, row_number() OVER () AS n FROM silver_sales WHERE sls_order_dt IS NOT NULL) line
        LEFT JOIN silver_products p ON upper(rtrim(p.prd_key, ' ')) = upper(rtrim(line.sls_prd_key, ' '))
            AND p.prd_start_dt <= line.sls_order_dt AND coalesce(p.prd_end_dt >= line.sls_order_dt, true)
        QUALIFY row_number() OVER (PARTITION BY line.n ORDER BY p.prd_start_dt DESC NULLS LAST, p.prd_id DESC NULLS LAST) = 1
    )
    LEFT JOIN (SELECT upper(rtrim(id, ' ')) AS id, arg_min(struct_pack(cat := cat), id).cat AS category
               FROM silver_categories GROUP BY 1) c ON c.id = upper(rtrim(cat_id, ' '))
    GROUP BY ALL
)
