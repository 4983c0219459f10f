"""Reports over the gold star: trends, breakdowns, per-customer and per-product reports.

Reports read the fact once, with the dimension columns they need carried
through the key-resolution join, so no report joins the fact a second time.
Aggregations pre-aggregate map-side; windows only run over already
aggregated rows (months, years, categories), never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import AS_OF_DEFAULT
from strata.functions.cleanse import fold
from strata.operators.joins import broadcast_if_small
from strata.plans.layers import silver_from_source, star_from_source

AS_OF = AS_OF_DEFAULT


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d)


def _sum_long(c: str) -> F.Column:
    return F.sum(F.col(c).cast("long"))


def monthly_sales(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Revenue, quantity, orders and customers per calendar month of the order date."""
    fact = star_from_source(spark, source_dir, as_of).fact_with(customer_columns=("customer_id",))
    dated = fact.where(F.col("order_date").isNotNull())
    return (dated.groupBy(F.trunc("order_date", "month").alias("order_month"))
            .agg(_sum_long("sales_amount").alias("total_sales"),
                 _sum_long("quantity").alias("total_quantity"),
                 F.countDistinct("order_number").alias("total_orders"),
                 F.countDistinct("customer_id").alias("total_customers")))


def country_category_sales(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Revenue and volume by customer country and product category."""
    fact = star_from_source(spark, source_dir, as_of).fact_with(("category",), ("country",))
    return (fact.groupBy("country", "category")
            .agg(_sum_long("sales_amount").alias("total_sales"),
                 _sum_long("quantity").alias("total_quantity"),
                 F.countDistinct("order_number").alias("total_orders"),
                 F.count(F.lit(1)).alias("line_count")))


def customer_summary(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per-customer report: identity, age, orders, revenue, variety, lifespan, recency, order value.

    Measures are aggregated over the fact with numeric buffers only (a hash
    aggregate); identity columns come from the small customer dimension,
    joined to the per-customer result afterwards.
    """
    star = star_from_source(spark, source_dir, as_of)
    fact = star.fact_with(customer_columns=("customer_id",))
    per = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_id").agg(
        F.countDistinct("order_number").alias("total_orders"),
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.countDistinct("product_key").alias("total_products"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    identity = star.dim_customer.rows.groupBy("customer_id").agg(
        F.min("customer_number").alias("customer_number"),
        F.min(F.concat("first_name", F.lit(" "), "last_name")).alias("customer_name"),
        F.min("birthdate").alias("birthdate"))
    joined = per.join(broadcast_if_small(identity, known_rows=star.dim_customer.count), "customer_id")
    ref = F.lit(as_of).cast("timestamp_ntz").cast("date")
    b = F.col("birthdate")
    before_birthday = (F.month(ref) < F.month(b)) | ((F.month(ref) == F.month(b)) & (F.dayofmonth(ref) < F.dayofmonth(b)))
    age = F.year(ref) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    return joined.select(
        "customer_id", "customer_number", "customer_name",
        age.cast("int").alias("age"),
        "total_orders", "total_sales", "total_quantity", "total_products", "first_order", "last_order",
        (_month_index(F.col("last_order")) - _month_index(F.col("first_order"))).cast("int").alias("lifespan_months"),
        (_month_index(ref) - _month_index(F.col("last_order"))).cast("int").alias("recency_months"),
        F.try_divide(F.col("total_sales").cast("double"), F.col("total_orders").cast("double")).alias("avg_order_value"),
    )


def _product_attributes(star, columns) -> DataFrame:
    dims = star.dim_product.rows.select("product_key", *columns)
    return broadcast_if_small(dims, known_rows=star.dim_product.count)


def product_summary(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per-product report: attributes, orders, customers, revenue, quantity, sale dates, price."""
    star = star_from_source(spark, source_dir, as_of)
    fact = star.fact_with(customer_columns=("customer_id",))
    per = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.countDistinct("order_number").alias("total_orders"),
        F.countDistinct("customer_id").alias("total_customers"),
        _sum_long("sales_amount").alias("total_sales"),
        _sum_long("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_sale"),
        F.max("order_date").alias("last_sale"),
    )
    attrs = _product_attributes(star, ("product_number", "product_name", "category", "subcategory", "cost"))
    price = F.when(F.col("total_quantity") != 0,
                   F.col("total_sales").cast("double") / F.col("total_quantity").cast("double"))
    return per.join(attrs, "product_key").select(
        "product_key", "product_number", "product_name", "category", "subcategory", "cost", "total_orders",
        "total_customers", "total_sales", "total_quantity", "first_sale", "last_sale",
        price.alias("avg_selling_price"))


def running_monthly_sales(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Cumulative revenue by month and a running mean of the monthly average price.

    The running window orders the per-month rows, a table with one row per
    calendar month, so its single partition stays small at any scale.
    """
    fact = star_from_source(spark, source_dir, as_of).fact_sales
    months = (fact.where(F.col("order_date").isNotNull())
              .groupBy(F.trunc("order_date", "month").alias("order_month"))
              .agg(_sum_long("sales_amount").alias("total_sales"),
                   F.avg(F.col("price").cast("double")).alias("avg_price")))
    w = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "order_month", "total_sales",
        F.sum(F.coalesce(F.col("total_sales"), F.lit(0).cast("long"))).over(w).alias("running_total_sales"),
        "avg_price",
        F.avg("avg_price").over(w).alias("moving_avg_price"),
    )


def product_year_over_year(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Yearly revenue per product against the previous year and the product's average year."""
    star = star_from_source(spark, source_dir, as_of)
    yearly = (star.fact_sales.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("product_key", F.year("order_date").alias("order_year"))
              .agg(_sum_long("sales_amount").alias("current_sales")))
    yearly = yearly.join(_product_attributes(star, ("product_name",)), "product_key")
    by_year = Window.partitionBy("product_key").orderBy("order_year")
    prev_year = F.lag("order_year").over(by_year)
    prev_sales = F.when(prev_year == F.col("order_year") - 1, F.lag("current_sales").over(by_year))
    avg_sales = F.avg(F.col("current_sales").cast("double")).over(Window.partitionBy("product_key"))
    return yearly.select(
        "product_key", F.col("order_year").cast("int").alias("order_year"), "product_name", "current_sales",
        prev_sales.alias("prev_year_sales"),
        (F.col("current_sales") - prev_sales).alias("diff_prev"),
        avg_sales.alias("avg_sales"),
        (F.col("current_sales").cast("double") - avg_sales).alias("diff_avg"),
    )


def category_revenue_share(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each category's revenue and its percentage of total revenue.

    The total is a window over the per-category rows (one per category).
    """
    fact = star_from_source(spark, source_dir, as_of).fact_with(("category",))
    per = fact.groupBy("category").agg(_sum_long("sales_amount").alias("total_sales"))
    total = F.sum("total_sales").over(Window.partitionBy())
    return per.select("category", "total_sales",
                      F.try_divide(F.col("total_sales").cast("double") * 100.0, total.cast("double")).alias("share_pct"))


def top_products(spark: SparkSession, source_dir: str, as_of: str = AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, keeping every product tied at the cut-off.

    The cut-off is the k-th highest total, found with a distributed top-k
    (each partition keeps its best k); every product at or above it has rank
    at most k, so ranks are computed over that short list only.
    """
    star = star_from_source(spark, source_dir, as_of)
    per = (star.fact_sales.where(F.col("product_key").isNotNull())
           .groupBy("product_key")
           .agg(_sum_long("sales_amount").alias("total_sales"))
           .where(F.col("total_sales").isNotNull()))
    best = per.select("total_sales").orderBy(F.col("total_sales").desc()).limit(k).agg(F.min("total_sales")).first()[0]
    columns = ["rank", "product_key", "product_number", "product_name", "total_sales"]
    short = per.where(F.col("total_sales") >= F.lit(best)) if best is not None else per.limit(0)
    short = short.join(_product_attributes(star, ("product_number", "product_name")), "product_key")
    rank = F.rank().over(Window.orderBy(F.col("total_sales").desc()))
    return short.withColumn("rank", rank.cast("int")).select(*columns)


def order_totals(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """One row per sales order from the cleansed lines: lines, date, customers, revenue, products."""
    sales = silver_from_source(spark, source_dir, as_of)["crm_sales_details"]
    return sales.groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("sls_order_dt").alias("order_date"),
        F.countDistinct("sls_cust_id").alias("customer_count"),
        _sum_long("sls_sales").alias("total_sales"),
        _sum_long("sls_quantity").alias("total_quantity"),
        F.countDistinct(fold("sls_prd_key")).alias("product_count"),
    )


def shipping_delay_by_category(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Shipping delay per category: dated lines, mean and longest delay, lines shipped early."""
    fact = star_from_source(spark, source_dir, as_of).fact_with(("category",))
    both = F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull()
    delay = F.when(both, F.datediff("shipping_date", "order_date"))
    return fact.groupBy("category").agg(
        F.count(delay).alias("dated_lines"),
        F.avg(delay.cast("double")).alias("avg_ship_days"),
        F.max(delay).cast("int").alias("max_ship_days"),
        F.count(F.when(F.col("shipping_date") < F.col("order_date"), 1)).alias("early_lines"),
    )


def cohort_retention(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers grouped by first-order month, and how many buy again in each later month.

    Lines are first reduced to distinct (customer, month) pairs, so a customer
    with many lines weighs no more than one row per month afterwards.
    """
    fact = star_from_source(spark, source_dir, as_of).fact_with(customer_columns=("customer_id",))
    active = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("month"))
              .distinct())
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    with_cohort = active.withColumn("cohort_month", cohort)
    offset = (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int")
    counts = with_cohort.groupBy("cohort_month", offset.alias("month_offset")) \
        .agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.where(F.col("month_offset") == 0).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size",
        (F.col("active_customers").cast("double") / F.col("cohort_size").cast("double")).alias("retention"))
