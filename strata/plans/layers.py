"""Read the raw tables of a source folder and build the silver and gold layers lazily."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from strata import AS_OF_DEFAULT
from strata.plans.warehouse import SILVER_BUILDERS, Star, build_star
from strata.sources.extracts import read_extract


class SilverTables(Mapping):
    """The six silver tables of a source folder, each built on first use.

    Building a silver table can start a Spark job (product versions store
    their range chunks), so tables a job never touches are never built.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of: str):
        self._spark, self._source_dir, self._as_of = spark, source_dir, as_of
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = SILVER_BUILDERS[name](read_extract(self._spark, self._source_dir, name), self._as_of)
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SILVER_BUILDERS)

    def __len__(self) -> int:
        return len(SILVER_BUILDERS)


def silver_from_source(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> Mapping[str, DataFrame]:
    """The six silver tables computed from the raw tables of ``source_dir``."""
    return SilverTables(spark, source_dir, as_of)


def star_from_source(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> Star:
    """The gold star computed from the raw tables of ``source_dir``."""
    return build_star(silver_from_source(spark, source_dir, as_of))
