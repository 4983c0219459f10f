"""Estimators and samplers: heavy hitters, stratified samples, seeded random keys.

Heavy hitters are counted over all rows.  Stratified samples draw
an exact number of rows per stratum without moving a whole stratum into one
task: a seeded random key pre-filters each stratum to a little over its quota
before the per-stratum ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.session import stage

TWO_POW_64 = float(2 ** 64)


def uniform_key(seed: int, *cols: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) from a seed and the row's values."""
    h = F.xxhash64(F.lit(seed), *cols).cast("double")
    return (h + F.lit(TWO_POW_64 / 2)) / F.lit(TWO_POW_64)


def heavy_hitters(df: DataFrame, key: Column, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the non-NULL keys of ``df``, with their counts.

    All rows are counted, in each task first, so one pass and a small shuffle
    are enough and no key can be missed.
    """
    counts, _ = stage(df.select(key.alias("key")).where(F.col("key").isNotNull()).groupBy("key")
                      .agg(F.count(F.lit(1)).alias("count")))
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= share * total)


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int,
                      max_broadcast_strata: int = 100_000) -> DataFrame:
    """Exactly ``ceil(n * fraction)`` rows of each stratum of ``n`` rows, without replacement.

    Every row of a stratum is equally likely and the same seed gives the same
    sample.  A random key is computed per row from the seed and the row's
    values (give ``df`` a row id column if identical rows must be drawn
    independently); each stratum is first cut to the rows whose key lies
    below a threshold chosen to keep a little more than its quota, and only
    those rows are ranked, so even a stratum holding most of the rows ranks
    about ``fraction`` of them.  A stratum the threshold leaves short is
    retried with a wider margin.
    """
    cols = [F.col(c) for c in df.columns]
    sizes = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select(F.col(stratum).alias("_s"), "_n",
                         F.ceil(F.col("_n") * F.lit(fraction)).cast("long").alias("_k"))
    sizes = broadcast_if_small(sizes, max_broadcast_strata)
    keyed = df.withColumn("_r", uniform_key(seed, *cols))
    joined = keyed.join(sizes, keyed[stratum].eqNullSafe(sizes["_s"]), "inner").drop("_s")
    margin = 10.0
    while True:
        threshold = (F.col("_k") + F.lit(margin) * F.sqrt(F.col("_k")) + F.lit(margin)) / F.col("_n")
        cut = joined.where(F.col("_r") < threshold)
        kept = cut.groupBy(F.col(stratum).alias("_s")).agg(F.count(F.lit(1)).alias("_kept"))
        short = (sizes.join(kept, sizes["_s"].eqNullSafe(kept["_s"]), "left")
                 .where(F.coalesce(F.col("_kept"), F.lit(0)) < F.col("_k")).limit(1).count())
        if short == 0:
            break
        margin *= 10
    rank = F.row_number().over(Window.partitionBy(stratum).orderBy("_r", *cols))
    return cut.withColumn("_rank", rank).where(F.col("_rank") <= F.col("_k")).select(*df.columns)
