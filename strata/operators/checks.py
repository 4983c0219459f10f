"""Rule checks over a table in one pass: how many rows fail each rule, and the failing rows themselves."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from strata.operators.joins import attach_dimension


def run_checks(df: DataFrame, rules: Mapping[str, Column], folder: str) -> list[tuple[str, int, int]]:
    """Apply all ``rules`` (name and when a row fails) to ``df``; returns name, rows checked and rows failed.

    Every row that fails a rule is written to ``folder`` once, with the names of
    all rules it fails in ``failed_checks``.  Counting and writing share one scan.
    A rule that comes out NULL does not fail.
    """
    seen = Observation(f"checks_{uuid.uuid4().hex[:12]}")
    named = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in rules.items()]))
    judged = df.withColumn("failed_checks", named)
    counts = [F.count_if(F.array_contains("failed_checks", name)).alias(name) for name in rules]
    judged.observe(seen, F.count(F.lit(1)).alias("_rows"), *counts).where(F.size("failed_checks") > 0).write.parquet(folder)
    return [(name, int(seen.get["_rows"]), int(seen.get[name])) for name in rules]


def with_repeats(df: DataFrame, key: Column, name: str) -> DataFrame:
    """``df`` with the flag ``name``: whether another row has the same ``key`` (false for NULL)."""
    repeated = df.groupBy(key.alias("_repeated")).agg(F.count(F.lit(1)).alias("_n")) \
        .where((F.col("_n") > 1) & F.col("_repeated").isNotNull()).drop("_n")
    return attach_dimension(df, repeated, key, F.col("_repeated")) \
        .withColumn(name, F.col("_repeated").isNotNull()).drop("_repeated")
