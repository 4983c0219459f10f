"""Market-basket jobs: products bought together and the bundles they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import AS_OF_DEFAULT
from strata.functions.cleanse import fold
from strata.operators.graph import co_occurring_pairs, connected_components
from strata.plans.layers import silver_from_source

AS_OF = AS_OF_DEFAULT
MIN_ORDERS = 5


def _pairs(spark: SparkSession, source_dir: str, as_of: str, min_orders: int) -> DataFrame:
    sales = silver_from_source(spark, source_dir, as_of)["crm_sales_details"]
    lines = sales.select("sls_ord_num", fold("sls_prd_key").alias("product"))
    return co_occurring_pairs(lines, "sls_ord_num", "product", min_orders)


def bought_together(spark: SparkSession, source_dir: str, as_of: str = AS_OF, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Pairs of products found together in at least ``min_orders`` orders."""
    return _pairs(spark, source_dir, as_of, min_orders).select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
        F.col("baskets_together").alias("orders_together"))


def product_bundles(spark: SparkSession, source_dir: str, as_of: str = AS_OF, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Connected components of the graph of products often bought together."""
    pairs = _pairs(spark, source_dir, as_of, min_orders)
    return connected_components(pairs, "item_a", "item_b").select(
        F.col("node").alias("product"), "component", "component_size")
