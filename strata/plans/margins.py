"""Gross margin: every sale costed at the product version of its order date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import AS_OF_DEFAULT
from strata.functions.cleanse import fold
from strata.operators.joins import attach_dimension, broadcast_if_small
from strata.operators.windows import disjoint_periods
from strata.plans.layers import silver_from_source


def costed_sales(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Dated sales lines with the id, cost and category of the one product version valid on their order date.

    Every line appears once; without a version the three columns are NULL.  Of
    several valid versions the latest start counts, then the greatest id.
    """
    periods = disjoint_periods(products, fold("prd_key"), "prd_start_dt", "prd_end_dt", "prd_id", ["prd_cost", "cat_id"])
    names = categories.where(F.col("id").isNotNull()).groupBy(fold("id").alias("_id")) \
        .agg(F.min(F.struct("id", "cat"))["cat"].alias("category"))
    versions = periods.join(broadcast_if_small(names), fold("cat_id") == F.col("_id"), "left").drop("_id", "cat_id")
    dated = sales.where(F.col("sls_order_dt").isNotNull())
    return attach_dimension(dated, versions, fold("sls_prd_key"), F.col("key"),
                            extra=F.col("sls_order_dt").between(F.col("valid_from"), F.col("valid_to")))


def category_margins(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Revenue, cost and margin by order year and product category, with the revenue that has no known cost apart."""
    silver = silver_from_source(spark, source_dir, as_of)
    lines = costed_sales(silver["crm_sales_details"], silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    amount = F.col("sls_sales").cast("long")
    uncosted = F.col("prd_id").isNull() | F.col("sls_quantity").isNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    sums = lines.groupBy(F.year("sls_order_dt").alias("order_year"), "category").agg(
        total(amount).alias("revenue"), total(F.when(uncosted, amount)).alias("uncosted_revenue"),
        total(F.when(~uncosted, F.col("sls_quantity").cast("long") * F.col("prd_cost"))).alias("cost"))
    costed = F.col("revenue") - F.col("uncosted_revenue")
    return sums.withColumn("margin", costed - F.col("cost")) \
        .withColumn("margin_pct", F.when(costed != 0, 100.0 * F.col("margin") / costed))
