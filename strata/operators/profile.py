"""Data-quality operators: column profiles and repeated-key reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: rows, NULLs, distinct values, blank and padded text.

    The table is unpivoted to (column, value) pairs and reduced to distinct
    pairs with their multiplicity; the map-side partial aggregate collapses
    frequent values before the shuffle, so a value holding a large share of
    the rows costs one row per partition.  Values are compared exactly (case
    and padding count).  ``blank_count`` and ``padded_count`` are NULL for
    columns that are not text.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.lit(c in text_cols).alias("is_text"))
        for c in df.columns
    ])).alias("p")
    values = (df.select(pairs).select("p.*")
              .groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n")))
    blank = F.col("value").isNotNull() & (F.trim(F.col("value")) == F.lit(""))
    padded = F.col("value").isNotNull() & ~blank & (F.col("value").startswith(" ") | F.col("value").endswith(" "))
    per_column = values.groupBy("column_name", "is_text").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_count"),
        F.sum(F.when(padded, F.col("n")).otherwise(0)).alias("padded_count"),
    )
    return per_column.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("row_count").cast("long").alias("row_count"),
        F.col("null_count").cast("long").alias("null_count"),
        F.col("distinct_count").cast("long").alias("distinct_count"),
        F.when(F.col("is_text"), F.col("blank_count")).cast("long").alias("blank_count"),
        F.when(F.col("is_text"), F.col("padded_count")).cast("long").alias("padded_count"),
    )


def repeated_keys(df: DataFrame, key: str, version: str) -> DataFrame:
    """Keys stored more than once: rows, distinct whole rows, dated rows, newest version, ties.

    Whole rows are compared exactly with NULLs equal.  ``newest_tied`` is true
    when more than one distinct row carries the newest ``version`` value (or,
    with no value at all, when the key has more than one distinct row).
    Distinct rows are formed first, with their multiplicity, so repeats are
    reduced map-side.
    """
    distinct_rows = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    newest = F.max(version).over(Window.partitionBy(key))
    marked = distinct_rows.withColumn("_newest", newest)
    at_newest = F.when(F.col("_newest").isNull() | (F.col(version) == F.col("_newest")), 1)
    per_key = marked.groupBy(key).agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col(version).isNotNull(), F.col("_n")).otherwise(0)).alias("dated_rows"),
        F.max(version).alias("newest_create_date"),
        F.count(at_newest).alias("_at_newest"),
    )
    return per_key.where(F.col("row_count") > 1).select(
        key,
        F.col("row_count").cast("long").alias("row_count"),
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
        F.col("dated_rows").cast("long").alias("dated_rows"),
        "newest_create_date",
        (F.col("_at_newest") > 1).alias("newest_tied"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames with the same columns."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
