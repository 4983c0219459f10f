"""Past bronze loads, run again from the archived text of their extract files.

The archive is one table of lines (``load_id``, ``table_name``, ``line_no``,
``line``).  The files of a table are read and judged together, so that the number
of Spark jobs does not grow with the number of loads.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.audit import LoadError, TableLoad, load_run, read_rejects, read_runs, stored_together
from strata.plans.loads import MAX_ERRORS, check_rejects, ensure_tables, judge_lines, keep_rejected
from strata.schemas import ARCHIVE_LINES, BRONZE, TABLE_ORDER
from strata.sources.feed import data_lines
from strata.session import shuffle_partitions
from strata.sources.tables import Warehouse, fresh_warehouse, full_refresh


@dataclass
class JudgedFiles:
    """The judged files of one table: how many lines of each load are valid and rejected, and the time it took."""

    valid: dict[int, int] = field(default_factory=dict)
    rejected: dict[int, int] = field(default_factory=dict)
    seconds: float = 0


def _load_files(wh: Warehouse, archive: DataFrame, table: str, loads: set[int]) -> JudgedFiles:
    """Judge and store the files of a table for all ``loads`` and let the table hold what they leave in it.

    The rows of all files share a folder, each with its load, so that neither the
    files written nor the changes to the catalog grow in number with the loads.
    """
    clock, files = time.monotonic(), JudgedFiles()
    lines = archive.where((F.col("table_name") == table) & F.col("load_id").isin(loads))
    dealt = data_lines(lines).repartition(shuffle_partitions(wh.spark), "load_id", "line_no")
    _, stored, _ = judge_lines(wh, table, dealt, ["load_id"])
    for r in stored.groupBy("load_id", "rejected").count().collect():  # two rows a load
        (files.rejected if r["rejected"] else files.valid)[r["load_id"]] = r["count"]
    if files.rejected:
        keep_rejected(wh, F.col("load_id"), table, stored)
    good = [load_id for load_id in loads if files.rejected.get(load_id, 0) <= MAX_ERRORS]
    if good:  # every good file replaces the table's rows, so those of the last one stay
        last = stored.where(~F.col("rejected") & (F.col("load_id") == max(good)))
        full_refresh(wh, last.select(BRONZE[table].names), "bronze", table)
    files.seconds = time.monotonic() - clock
    return files


def replay_loads(wh: Warehouse, archive: DataFrame) -> None:
    """Run all archived bronze loads in the order of their ids; a failed one does not keep the next from running.

    The files are judged table by table, for all loads that no earlier table has
    stopped.  Each bronze table then holds the rows of its last good file.  As the
    files are judged together, that time counts in the duration of each load.
    """
    ensure_tables(wh)
    clock = time.monotonic()
    there = {(r.load_id, r.table_name) for r in archive.select("load_id", "table_name").distinct().collect()}  # six a load
    loads = sorted({load_id for load_id, _ in there})
    running = set(loads)
    judged = {}
    for table in TABLE_ORDER:
        running = {load_id for load_id in running if (load_id, table) in there}
        judged[table] = files = _load_files(wh, archive, table, running)
        running = {load_id for load_id in running if files.rejected.get(load_id, 0) <= MAX_ERRORS}
    spent = time.monotonic() - clock

    def judge(record: TableLoad, load_id: int) -> None:
        table, files = record.table_name, judged[record.table_name]
        if (load_id, table) not in there:
            raise FileNotFoundError(f"load {load_id} has no file for {table}")
        record.rows_rejected = files.rejected.get(load_id, 0)
        record.rows_read = files.valid.get(load_id, 0) + record.rows_rejected
        check_rejects(record, f"{table} of load {load_id}")

    with stored_together(wh) as store:
        for load_id in loads:
            try:
                with load_run(wh, "bronze", str(load_id), store, spent) as run:
                    for table in TABLE_ORDER:
                        run.load(table, lambda record, load_id=load_id: judge(record, load_id), judged[table].seconds)
            except LoadError:
                continue  # the run's record says why


def _replayed(spark: SparkSession, source_dir: str) -> Warehouse:
    wh = fresh_warehouse(spark)
    replay_loads(wh, spark.read.schema(ARCHIVE_LINES).parquet(f"{source_dir.rstrip('/')}/extract_file_lines.parquet"))
    return wh


def archived_load_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome, failed table, totals and duration of every archived bronze load."""
    return read_runs(_replayed(spark, source_dir)).select(
        F.col("run_id").cast("long").alias("load_id"), "status", "failed_table", "tables_loaded", "rows_loaded",
        "rows_rejected", "seconds")


def archived_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line that the archived bronze loads rejected, with its reason and the column at fault."""
    return read_rejects(_replayed(spark, source_dir)).withColumn("load_id", F.col("run_id").cast("long")).select(
        "load_id", "table_name", "line_no", "reason", "column_name", "line")
