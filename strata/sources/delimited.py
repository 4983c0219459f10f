"""Delimited text with a declared schema: comma-separated, unquoted, bound by position.

The source systems deliver comma-separated lines without quoting: quotes are
ordinary characters, an empty field is NULL, and fields bind to the declared
columns by position.  A line that has the wrong number of fields, a field
over the text limit, or a field that does not convert to its column type is
rejected with a reason instead of failing the whole read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from strata.schemas import TEXT_LIMIT

INTEGER_TEXT = r"^-?[0-9]+\z"
TIMESTAMP_TEXT = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _field(fields: Column, i: int) -> Column:
    return F.try_element_at(fields, F.lit(i + 1))


def _convert(raw: Column, data_type) -> tuple[Column, Column]:
    """(typed value, conversion ok) for one non-empty field."""
    if isinstance(data_type, (IntegerType, LongType)):
        typed = raw.try_cast(data_type.simpleString())
        return typed, raw.rlike(INTEGER_TEXT) & typed.isNotNull()
    if isinstance(data_type, DateType):
        typed = F.try_to_date(raw, "yyyy-MM-dd")
        return typed, typed.isNotNull()
    if isinstance(data_type, TimestampNTZType):
        typed = raw.try_cast("timestamp_ntz")  # read as written, whatever the session's time zone
        return typed, raw.rlike(TIMESTAMP_TEXT) & typed.isNotNull()
    if isinstance(data_type, StringType):
        return raw, F.lit(True)
    typed = raw.try_cast(data_type.simpleString())
    return typed, typed.isNotNull()


def parse_delimited(lines: DataFrame, line: str, schema: StructType, sep: str = ",",
                    text_limit: int = TEXT_LIMIT) -> DataFrame:
    """Split ``line`` into the columns of ``schema`` and add ``reject_reason``.

    ``reject_reason`` is NULL for a valid line, else the first problem found:
    a wrong field count, a field longer than ``text_limit`` characters, or a
    field that does not convert to its column's type (integers must be an
    optional minus and digits within the type's range).  Columns of rejected
    lines are NULL.  Other columns of ``lines`` are kept in front.
    """
    # Splitting is the costly step: produce the fields once per line as a generated column, so that
    # filters on the reject reason are not rewritten to split the line again for every reference.
    lines = lines.select("*", F.explode(F.array(F.split(F.col(line), re.escape(sep), -1))).alias("_fields"))
    fields = F.col("_fields")
    n = len(schema.fields)
    typed_cols, reason = [], F.when(F.size(fields) != n, F.lit("wrong field count"))
    lines = lines.select("*", *[_field(fields, i).alias(f"_raw{i}") for i in range(n)])
    too_long = None
    for i in range(n):
        c = F.length(F.col(f"_raw{i}")) > text_limit
        too_long = c if too_long is None else too_long | c
    reason = reason.when(too_long, F.lit(f"field over {text_limit} characters"))
    for i, f in enumerate(schema.fields):
        raw = F.col(f"_raw{i}")
        typed, ok = _convert(raw, f.dataType)
        empty = raw == F.lit("")
        reason = reason.when(~empty & ~ok, F.lit(f"{f.name} not a valid {f.dataType.simpleString()}"))
        typed_cols.append((f.name, F.when(empty, F.lit(None)).otherwise(typed).cast(f.dataType)))
    keep = [c for c in lines.columns if c not in (line, "_fields") and not c.startswith("_raw")]
    staged = lines.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return staged.select(*keep, *[F.when(ok, expr).alias(name) for name, expr in typed_cols],
                         F.col(line), "reject_reason")


def first_fault(schema: StructType, sep: str = ",", text_limit: int = TEXT_LIMIT, line: str = "line") -> Column:
    """Why a rejected ``line`` does not fit ``schema``: ``reason`` and ``column_name`` of its leftmost faulty field.

    Reasons are ``field_count`` (no column), ``too_long`` and ``not_convertible``;
    both fields are NULL for a valid line.
    """
    fields = F.split(F.col(line), re.escape(sep), -1)

    def fault(reason: str, column: str | None) -> Column:
        return F.struct(F.lit(reason).alias("reason"), F.lit(column).cast("string").alias("column_name"))

    found = F.when(F.size(fields) != len(schema.fields), fault("field_count", None))
    for i, f in enumerate(schema.fields):
        raw = _field(fields, i)
        found = found.when(F.length(raw) > text_limit, fault("too_long", f.name))
        if not isinstance(f.dataType, StringType):
            found = found.when((raw != "") & ~_convert(raw, f.dataType)[1], fault("not_convertible", f.name))
    return found


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of delimited files under ``path``: the header line of each file and
    empty lines are skipped; line ends (``\\n`` or ``\\r\\n``) are removed.

    The CSV reader is used with a separator that never occurs, so each line is
    one field and quotes stay ordinary characters.
    """
    return (spark.read.schema("line string")
            .option("header", "true")
            .option("enforceSchema", "true")
            .option("sep", "\u0001")
            .option("quote", "")
            .option("escape", "")
            .option("encoding", "UTF-8")
            .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Typed rows of the delimited files under ``path`` with ``reject_reason`` per line."""
    return parse_delimited(read_lines(spark, path), "line", schema)
