"""Readers for the six raw extracts and the delivery-feed lines stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.schemas import BRONZE, FEED_LINES


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract with its declared schema (no inference)."""
    return spark.read.schema(BRONZE[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_extracts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six raw extracts, keyed by table name."""
    return {name: read_extract(spark, source_dir, name) for name in BRONZE}


def read_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text lines of the sales delivery files as landed: file, arrival, line number, text."""
    return spark.read.schema(FEED_LINES).parquet(f"{source_dir.rstrip('/')}/sales_feed_lines.parquet")
