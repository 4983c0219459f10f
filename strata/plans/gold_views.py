"""The gold star as SQL views over the silver tables.

A view keeps its statement, not a plan, so each read sees the silver tables as
they are then, in every session that shares the catalog.  The sales fact sends the
numbers and keys of the current products, of which there are few beside the sales,
to all tasks.  For other joins Spark decides from the tables' sizes at the time of the read.

Surrogate keys run 1..N without moving all rows to one task: rows are placed
within an order-preserving bucket, and each bucket starts after the earlier ones.
"""

from __future__ import annotations

from strata.schemas import GOLD, GOLD_COMMENTS
from strata.sources.tables import Warehouse, publish_view

DIM_CUSTOMER = """
WITH people AS (
    SELECT if(trim(cid) = '', 0L, CAST(trim(cid) AS BIGINT)) AS id, bdate, gen FROM {silver}.erp_cust_az12
), homes AS (
    SELECT if(trim(cid) = '', 0L, CAST(trim(cid) AS BIGINT)) AS id, cntry FROM {silver}.erp_loc_a101
), matched AS (
    SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name,
           cst_lastname AS last_name, cntry AS country, cst_marital_status AS marital_status,
           if(upper(rtrim(cst_gndr)) <> 'N/A', cst_gndr, coalesce(gen, 'N/A')) AS gender,
           bdate AS birthdate, cst_create_date AS create_date, cst_id DIV 65536 AS bucket
    FROM {silver}.crm_cust_info
    LEFT JOIN people ON people.id = cst_id
    LEFT JOIN homes ON homes.id = cst_id
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY customer_id, country, birthdate, gender,
                                 customer_number, first_name, last_name, marital_status, create_date) AS place
    FROM matched
), starts AS (
    SELECT bucket, sum(max(place)) OVER (ORDER BY bucket) - max(place) AS earlier FROM placed GROUP BY bucket
)
SELECT earlier + place AS customer_key, customer_id, customer_number, first_name, last_name, country,
       marital_status, gender, birthdate, create_date
FROM placed JOIN starts USING (bucket)
"""

DIM_PRODUCT = """
WITH current_versions AS (
    SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name, cat_id AS category_id,
           cat AS category, subcat AS subcategory, prd_cost AS cost, prd_line AS product_line, maintenance,
           prd_start_dt AS start_date, upper(rtrim(prd_key)) AS number,
           struct(prd_start_dt, left(upper(rtrim(prd_key)), 4)) AS bucket
    FROM {silver}.crm_prd_info
    LEFT JOIN {silver}.erp_px_cat_g1v2 ON upper(rtrim(id)) = upper(rtrim(cat_id))
    WHERE prd_end_dt IS NULL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY start_date, number, product_id, category,
                                 subcategory, maintenance) AS place
    FROM current_versions
), starts AS (
    SELECT bucket AS of_bucket, sum(max(place)) OVER (ORDER BY bucket) - max(place) AS earlier
    FROM placed GROUP BY bucket
)
SELECT earlier + place AS product_key, product_id, product_number, product_name, category_id, category,
       subcategory, cost, product_line, maintenance, start_date
FROM placed JOIN starts ON bucket <=> of_bucket
"""

FACT_SALES = """
SELECT /*+ BROADCAST(dim_product) */
       sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date,
       sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount,
       sls_quantity AS quantity, sls_price AS price
FROM {silver}.crm_sales_details
LEFT JOIN {gold}.dim_product ON upper(rtrim(product_number)) = upper(rtrim(sls_prd_key))
LEFT JOIN {gold}.dim_customer ON customer_id = sls_cust_id
"""

# In the order in which they can be created: the fact reads both dimensions.
GOLD_VIEWS = {"dim_customer": DIM_CUSTOMER, "dim_product": DIM_PRODUCT, "fact_sales": FACT_SALES}


def publish_gold(wh: Warehouse) -> None:
    """Create or replace the three views in the gold database, with a comment on every column."""
    for name, statement in GOLD_VIEWS.items():
        select = statement.format(silver=wh.database("silver"), gold=wh.database("gold"))
        publish_view(wh, "gold", name, select, {f.name: GOLD_COMMENTS[name][f.name] for f in GOLD[name].fields})
