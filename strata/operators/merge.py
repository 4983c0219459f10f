"""Upsert of corrected sales lines: the latest change per line key replaces the base rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import fold


def line_key(order: str = "sls_ord_num", product: str = "sls_prd_key") -> list[Column]:
    """A sales line's key: order number and product number, ignoring case and trailing spaces."""
    return [fold(order).alias("_k_order"), fold(product).alias("_k_product")]


def latest_per_key(changes: DataFrame, columns: Sequence[str],
                   order: Sequence[str] = ("delivered_at", "file_name", "line_no")) -> DataFrame:
    """The latest change per line key: greatest ``order`` values win.

    A ``max`` over a struct, so repeated changes of one key are reduced on the
    map side before the shuffle.
    """
    keyed = changes.select(*line_key(), *[F.col(c) for c in dict.fromkeys([*order, *columns])])
    rest = [c for c in columns if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_w")
    return keyed.groupBy("_k_order", "_k_product").agg(best) \
        .select("_k_order", "_k_product", *[F.col(f"_w.{c}").alias(c) for c in columns])


def merge_lines(base: DataFrame, changes: DataFrame, columns: Sequence[str],
                order: Sequence[str] = ("delivered_at", "file_name", "line_no")) -> DataFrame:
    """Base rows of keys without changes, plus one winning change per changed key.

    Adds ``source`` ('base' or 'feed').  Keys compare with NULLs equal, and
    applying the same changes again gives the same result.
    """
    return replace_lines(base, latest_per_key(changes, columns, order), columns)


def replace_lines(base: DataFrame, winners: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Base rows whose key has no winner, plus all ``winners`` (one row per key, from ``latest_per_key``)."""
    changed = winners.select("_k_order", "_k_product")
    b = base.select(*line_key(), *columns)
    kept = b.join(changed, b["_k_order"].eqNullSafe(changed["_k_order"])
                  & b["_k_product"].eqNullSafe(changed["_k_product"]), "left_anti")
    return (kept.select(*columns, F.lit("base").alias("source"))
            .unionByName(winners.select(*columns, F.lit("feed").alias("source"))))
