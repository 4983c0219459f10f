"""Warehouse loads: source files -> bronze -> silver -> gold views, with a load audit.

``load_bronze`` and ``load_silver`` refresh their six tables in a fixed order
and stop at the first failure.  Every table load and every run is recorded in
the audit (``strata.plans.audit``), and every rejected line is kept.  Rows are
counted during the write, so the data is not read a second time to count it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import AS_OF_DEFAULT
from strata.operators.joins import without_dimension
from strata.plans.audit import LoadError, Run, TableLoad, keep_rejects, load_run
from strata.plans.gold_views import GOLD_VIEWS, publish_gold
from strata.plans.star import cleansed_products
from strata.plans.warehouse import SILVER_BUILDERS
from strata.schemas import BRONZE, SILVER, SOURCE_FILES, TABLE_ORDER
from strata.sources.delimited import first_fault, parse_delimited, read_lines
from strata.sources.extracts import read_extracts
from strata.sources.tables import (
    Warehouse,
    conform_schema,
    delete_path,
    ensure_table,
    fresh_warehouse,
    full_refresh,
    init_layers,
    point_table,
    scan_table,
    write_version,
)

MAX_ERRORS = 10


class TooManyRejects(LoadError):
    """A source file had more unconvertible rows than allowed."""


def ensure_tables(wh: Warehouse) -> None:
    """Create the layer databases and any missing bronze and silver table.

    Impossible dates and overflowing amounts must fail a load, which Spark
    does only in ANSI mode, so a session without it is refused.
    """
    if wh.spark.conf.get("spark.sql.ansi.enabled") != "true":
        raise LoadError("loads need spark.sql.ansi.enabled=true, or bad dates and amounts would pass unseen")
    init_layers(wh, reset=False)
    for table in TABLE_ORDER:
        ensure_table(wh, "bronze", table, BRONZE[table])
        ensure_table(wh, "silver", table, SILVER[table])


def judge_lines(wh: Warehouse, table: str, lines: DataFrame, keep: Sequence[str] = ()) -> tuple[str, DataFrame, int]:
    """Judge the data lines of source files and write them to a new version folder of their bronze table.

    One pass writes both kinds: valid rows to ``rejected=false``, lines that do
    not convert or have the wrong field count to ``rejected=true``, with the
    columns ``keep`` of their lines.  Returns the folder, its rows and their number.
    """
    schema = BRONZE[table]
    numbered = lines if "line_no" in lines.columns else lines.withColumn("line_no", F.lit(None).cast("int"))
    judged = parse_delimited(numbered.select(*keep, "line_no", "line"), "line", schema)
    bad = F.col("reject_reason").isNotNull()
    both = judged.select(*keep, *schema.names, F.when(bad, F.col("line_no")).alias("line_no"),
                         F.when(bad, F.col("line")).alias("line"), bad.alias("rejected"))
    location, rows = write_version(wh, both, "bronze", table, ["rejected"])
    return location, wh.spark.read.schema(both.schema).parquet(location), rows


def keep_rejected(wh: Warehouse, run_id: Column, table: str, stored: DataFrame) -> None:
    """Add the rejected ones of judged lines to the history of rejects, each with its reason."""
    keep_rejects(wh, run_id, table, stored.where("rejected").withColumn("fault", first_fault(BRONZE[table]))
                 .select("*", "fault.*"))


def check_rejects(record: TableLoad, source: str, max_errors: int = MAX_ERRORS) -> None:
    """Count a judged file's valid lines as written, or fail if more than ``max_errors`` were rejected."""
    if record.rows_rejected > max_errors:
        raise TooManyRejects(f"{record.rows_rejected} rejected rows in {source}, more than {max_errors}")
    record.rows_written = record.rows_read - record.rows_rejected


def load_bronze_lines(run: Run, table: str, read: Callable[[], DataFrame], source: str,
                      max_errors: int = MAX_ERRORS) -> TableLoad:
    """Load the data lines of one source file into its bronze table.

    ``read`` gives the lines; it is called within the load, so that a missing
    file is recorded as its failure.  Rejected lines go to the history of rejects
    with their reason (and ``line_no``, if the lines have it).  More than
    ``max_errors`` rejects fail the load, which keeps the table's previous
    contents; the rejects are kept all the same.
    """
    def work(record: TableLoad) -> None:
        location, stored, record.rows_read = judge_lines(run.wh, table, read())
        record.rows_rejected = stored.where("rejected").count()
        if record.rows_rejected:
            keep_rejected(run.wh, F.lit(run.run_id), table, stored)
        try:
            check_rejects(record, source, max_errors)
        except TooManyRejects:
            delete_path(run.wh.spark, location)
            raise
        point_table(run.wh, "bronze", table, f"{location}/rejected=false")

    return run.load(table, work)


def load_bronze_table(wh: Warehouse, table: str, path: str, max_errors: int = MAX_ERRORS) -> TableLoad:
    """Load one delimited source file into its bronze table, as a run of its own."""
    with load_run(wh, "bronze") as run:
        return load_bronze_lines(run, table, lambda: read_lines(wh.spark, path), path, max_errors)


def load_bronze(wh: Warehouse, source_root: str, max_errors: int = MAX_ERRORS, run_id: str | None = None) -> list[TableLoad]:
    """Refresh the six bronze tables from the source files, stopping at the first failure."""
    ensure_tables(wh)
    with load_run(wh, "bronze", run_id) as run:
        for table in TABLE_ORDER:
            path = f"{source_root.rstrip('/')}/{SOURCE_FILES[table]}"
            load_bronze_lines(run, table, lambda path=path: read_lines(wh.spark, path), path, max_errors)
    return run.loads


def load_silver(wh: Warehouse, as_of: str = AS_OF_DEFAULT,
                bronze: dict[str, DataFrame] | None = None) -> list[TableLoad]:
    """Refresh the six silver tables from bronze with the cleansing rules, in order.

    ``bronze`` may supply the raw tables directly; by default they are read
    from the bronze layer.  Every row is stamped with ``as_of``.  A failure
    (an impossible date, text over the limit) stops the batch; the failed and
    later tables keep their previous contents.
    """
    ensure_tables(wh)
    with load_run(wh, "silver") as run:
        for table in TABLE_ORDER:
            source = bronze[table] if bronze is not None else scan_table(wh, "bronze", table)

            def work(record: TableLoad, table=table, source=source) -> None:
                # A count of a Parquet table reads only file footers; an observed count on the source
                # would be summed over every job that scans it (range sampling scans it twice).
                record.rows_read = source.count()
                result = conform_schema(SILVER_BUILDERS[table](source, as_of), SILVER[table])
                record.rows_written = full_refresh(wh, result, "silver", table)
                record.rows_rejected = 0

            run.load(table, work)
    return run.loads


def warehouse_counts(wh: Warehouse) -> DataFrame:
    """Row counts of every bronze and silver table and gold view, plus the orphan check."""
    parts = []
    for layer in ("bronze", "silver"):
        for table in TABLE_ORDER:
            parts.append(scan_table(wh, layer, table).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count"))
    for view in GOLD_VIEWS:
        counts = {("gold", view): F.count(F.lit(1))}
        if view == "fact_sales":  # its orphans are counted in the same pass
            counts["check", "orphans"] = F.count_if(without_dimension())
        rows = [F.struct(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), n.alias("row_count"))
                for (layer, name), n in counts.items()]
        parts.append(scan_table(wh, "gold", view).agg(F.array(*rows).alias("counts")).select(F.inline("counts")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_refresh(wh: Warehouse, source_root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Build the whole warehouse once: layers, bronze, silver, gold views, orphan check.

    Stops at the first failure.  Rerunning gives the same tables and counts,
    because every load replaces its table.
    """
    ensure_tables(wh)
    load_bronze(wh, source_root)
    load_silver(wh, as_of)
    publish_gold(wh)
    return warehouse_counts(wh)


# ------------------------------------------------------------ jobs over the source tables


def silver_load_counts(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Load silver from the raw tables into a fresh warehouse; rows read and written per table."""
    wh = fresh_warehouse(spark)
    loads = load_silver(wh, as_of, bronze=read_extracts(spark, source_dir))
    rows = [(x.table_name, x.rows_read, x.rows_written) for x in loads]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def silver_load_stamps(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Load silver into a fresh warehouse and report each table's rows and load-stamp range."""
    wh = fresh_warehouse(spark)
    load_silver(wh, as_of, bronze=read_extracts(spark, source_dir))
    parts = [scan_table(wh, "silver", t).agg(F.count(F.lit(1)).alias("row_count"),
                                              F.min("dwh_create_date").alias("min_stamp"),
                                              F.max("dwh_create_date").alias("max_stamp"))
             .select(F.lit(t).alias("table_name"), "row_count", "min_stamp", "max_stamp") for t in TABLE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conformed_products(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Silver products fitted to the silver table's columns and types, failing on long text."""
    return conform_schema(cleansed_products(spark, source_dir, as_of), SILVER["crm_prd_info"])


def _published(spark: SparkSession, source_dir: str, as_of: str) -> Warehouse:
    wh = fresh_warehouse(spark)
    load_silver(wh, as_of, bronze=read_extracts(spark, source_dir))
    publish_gold(wh)
    publish_gold(wh)
    return wh


def published_gold_views(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Publish the gold views over a fresh silver load; rows and columns of each view."""
    wh = _published(spark, source_dir, as_of)
    views = {v: scan_table(wh, "gold", v) for v in GOLD_VIEWS}
    parts = [rows.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(v).alias("view_name"), "row_count", F.lit(len(rows.columns)).alias("column_count"))
             for v, rows in views.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def published_view_columns(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Publish the gold views and list every view column with its type and whether it has a comment."""
    wh = _published(spark, source_dir, as_of)
    rows = []
    for view in GOLD_VIEWS:
        for pos, col in enumerate(spark.catalog.listColumns(wh.qualified("gold", view)), start=1):
            rows.append((view, pos, col.name, col.dataType, bool(col.description)))
    return spark.createDataFrame(rows, "view_name string, position int, column_name string, data_type string, "
                                       "has_comment boolean")
