"""Joins of the warehouse: ERP enrichment, category lookup, key resolution, orphans.

Two strategies are used for attaching a dimension to a large table:

* ``broadcast_if_small`` broadcasts the dimension only after a count
  has shown that it holds at most ``max_rows`` rows; otherwise the join
  shuffles both sides.
* ``left_join_salted`` handles the shuffle case when a few join keys carry a
  large share of the big side (a best-selling product, a shared customer
  account).  Hot keys are found on a sample, their big-side rows are spread
  over ``salt`` sub-keys, and only the dimension rows of those hot keys are
  replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import fold, text_key_as_id
from strata.session import shuffle_partitions, stage

DEFAULT_BROADCAST_ROWS = 2_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven to be at most ``max_rows``."""
    small = known_rows <= max_rows if known_rows is not None else row_count_at_most(df, max_rows)
    return F.broadcast(df) if small else df


def hot_keys(df: DataFrame, key: Column, fraction: float = 0.01, share: float | None = None,
             seed: int = 17) -> list:
    """Keys holding at least ``share`` of the rows of ``df``, estimated on a sample.

    By default that is half of what an even shuffle gives one task, and never
    more than one row in 200.
    The sampled key counts are stored once (one pass over the key column), and
    at most ``1 / share`` keys can qualify, so the list returned to the driver
    is bounded whatever the size of ``df``.
    """
    share = share or min(0.005, 0.5 / shuffle_partitions(df.sparkSession))
    sample = df.select(key.alias("_k")).sample(fraction=fraction, seed=seed)
    totals, _ = stage(sample.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")))
    sampled_rows = totals.agg(F.sum("_n")).first()[0] or 0
    if not sampled_rows:
        return []
    rows = totals.where(F.col("_n") >= F.lit(share * sampled_rows)).where(F.col("_k").isNotNull()).collect()
    return [r["_k"] for r in rows]


def left_join_salted(big: DataFrame, small: DataFrame, big_key: Column, small_key: Column,
                     hot: Sequence, salt: int = 32, extra: Column | None = None) -> DataFrame:
    """Left outer equi-join of ``big`` to ``small`` with hot keys spread over ``salt`` tasks.

    Rows of ``big`` whose key is hot or NULL get a salt from a hash of the row;
    rows of ``small`` with a hot key are replicated once per salt value, the
    others keep salt 0.  ``extra`` is an optional further join condition.  Results
    equal the plain left join.
    """
    spread = big_key.isNull() | big_key.isin(*hot) if hot else big_key.isNull()
    big_salt = F.when(spread, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt))).otherwise(F.lit(0))
    one = F.array(F.lit(0))
    small_salts = F.when(small_key.isin(*hot), F.sequence(F.lit(0), F.lit(salt - 1))).otherwise(one) if hot else one
    b = big.withColumn("_salt_b", big_salt.cast("int"))
    s = small.withColumn("_salt_s", F.explode(small_salts))
    cond = (big_key == small_key) & (F.col("_salt_b") == F.col("_salt_s"))
    return b.join(s, cond if extra is None else cond & extra, "left").drop("_salt_b", "_salt_s")


def attach_dimension(big: DataFrame, dim: DataFrame, big_key: Column, dim_key: Column,
                     dim_rows: int | None = None, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                     salt: int = 32, extra: Column | None = None) -> DataFrame:
    """Left join a dimension to a large table with a size-checked strategy.

    A dimension proven small is broadcast (no shuffle of ``big``).  A larger
    one is joined by shuffle, with the keys that dominate ``big`` salted.
    ``extra`` is an optional further join condition (for example a date range).
    """
    small = dim_rows <= max_broadcast_rows if dim_rows is not None else row_count_at_most(dim, max_broadcast_rows)
    if small:
        cond = big_key == dim_key
        return big.join(F.broadcast(dim), cond if extra is None else cond & extra, "left")
    return left_join_salted(big, dim, big_key, dim_key, hot_keys(big, big_key), salt, extra)


def enrich_on_numeric_key(df: DataFrame, other: DataFrame, int_key: str, text_key: str,
                          on_error: str = "raise") -> DataFrame:
    """Left join ``other`` whose text key, read as an integer, equals ``df[int_key]``.

    '00042' matches 42 and a blank key counts as 0.  Non-numeric text raises,
    or matches nothing with ``on_error="null"``.  Repeated keys in ``other``
    multiply rows; NULL keys never match.
    """
    o = other.withColumn("_num_key", text_key_as_id(F.col(text_key), on_error))
    return df.join(o, df[int_key] == o["_num_key"], "left").drop("_num_key")


def enrich_lookup(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str,
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join a lookup table on keys compared ignoring case and trailing spaces."""
    lk = lookup.withColumn("_lookup_key", fold(lookup_key))
    lk = broadcast_if_small(lk, max_broadcast_rows)
    return df.join(lk, fold(df[key]) == lk["_lookup_key"], "left").drop("_lookup_key")


def resolve_keys(sales: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
                 product_rows: int | None = None, customer_rows: int | None = None,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 product_columns: Sequence[str] = (), customer_columns: Sequence[str] = ()) -> DataFrame:
    """Attach product and customer surrogate keys to sales lines, keeping unmatched lines.

    Products match on the product number ignoring case and trailing spaces;
    customers on the id.  The current product version is used whatever the
    order date.  Adds ``product_key`` and ``customer_key`` to ``sales``, plus
    any requested dimension columns, so that reports need no second join.
    """
    products = dim_product.select(fold("product_number").alias("_pn"), "product_key", *product_columns)
    customers = dim_customer.select(F.col("customer_id").alias("_cid"), "customer_key", *customer_columns)
    with_product = attach_dimension(sales, products, fold(sales["sls_prd_key"]), F.col("_pn"),
                                    product_rows, max_broadcast_rows).drop("_pn")
    return attach_dimension(with_product, customers, F.col("sls_cust_id"), F.col("_cid"),
                            customer_rows, max_broadcast_rows).drop("_cid")


def without_dimension() -> Column:
    """Whether a fact row found no customer or no product."""
    return F.col("customer_key").isNull() | F.col("product_key").isNull()


def find_orphans(fact: DataFrame, fact_columns: Sequence[str], customer_columns: Sequence[str],
                 product_columns: Sequence[str]) -> DataFrame:
    """Fact rows missing either dimension, beside the columns of the dimension rows they reach.

    ``fact`` carries the named columns of both dimensions already, so this is
    a filter and needs no join.  The dimension keys come back as
    ``dim_customer_key`` and ``dim_product_key``.
    """
    return fact.where(without_dimension()).select(
        *fact_columns, F.col("customer_key").alias("dim_customer_key"), *customer_columns,
        F.col("product_key").alias("dim_product_key"), *product_columns)
