"""Row-level operators: projection with business names, key filters, load stamps."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``mapping``'s source columns in its order, renamed to their business names."""
    return df.select([F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Remove rows with no business key; all other rows, repeats included, stay."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def current_versions(df: DataFrame, end: str = "prd_end_dt") -> DataFrame:
    """Keep versions whose validity has no end; a future end counts as historical."""
    return df.where(F.col(end).isNull())


def stamp_load_time(df: DataFrame, as_of: str, name: str = "dwh_create_date") -> DataFrame:
    """Add the batch's load time, given as text without a time zone, to every row."""
    return df.withColumn(name, F.lit(as_of).cast("timestamp_ntz"))
