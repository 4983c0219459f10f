"""The load audit: one row per table load, one per run, and every rejected line.

All three are append-only Parquet tables beside the warehouse's layers, joined by
``run_id``.  Rows are stored before a failure is raised, so failed runs can be
queried like any other.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import Warehouse

SCHEMAS = {
    "load_audit": "batch string, table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint, "
                  "status string, error_message string, sql_state string, started_at timestamp_ntz, seconds double, run_id string",
    "load_runs": "run_id string, batch string, status string, failed_table string, error_message string, tables_loaded int, "
                 "rows_loaded bigint, rows_rejected bigint, started_at timestamp_ntz, seconds double",
    "rejected_lines": "run_id string, table_name string, line_no int, reason string, column_name string, line string",
}


Store = Callable[[str, tuple], None]


class LoadError(RuntimeError):
    """A table load failed; the message names the table and the cause."""


@dataclass
class TableLoad:
    """Outcome of one table load, as recorded in the audit."""

    batch: str
    table_name: str
    rows_read: int | None = None
    rows_written: int | None = None
    rows_rejected: int | None = None
    status: str = "ok"
    error_message: str | None = None
    sql_state: str | None = None
    started_at: dt.datetime | None = None
    seconds: float | None = None
    run_id: str | None = None


@dataclass
class Run:
    """One batch of table loads in progress."""

    wh: Warehouse
    batch: str
    run_id: str
    store: Store
    loads: list[TableLoad] = field(default_factory=list)

    def load(self, table: str, work: Callable[[TableLoad], None], spent: float = 0) -> TableLoad:
        """Run one table load, record its audit row, and re-raise a failure after recording it.

        ``spent`` is the time in seconds that the load has already taken.
        """
        started, clock = _begun(spent)
        record = TableLoad(self.batch, table, started_at=started, run_id=self.run_id)
        self.loads.append(record)
        try:
            work(record)
        except Exception as exc:
            record.status = "failed"
            record.error_message, record.sql_state = _error_details(exc)
            raise LoadError(f"{self.batch} load of {table} failed: {record.error_message}") from exc
        finally:
            record.seconds = time.monotonic() - clock
            self.store("load_audit", astuple(record))
        return record


def _path(wh: Warehouse, name: str) -> str:
    return f"{wh.root.rstrip('/')}/audit/{name}"


def _begun(spent: float) -> tuple[dt.datetime, float]:
    """When work began that has taken ``spent`` seconds so far: by the calendar and by the monotonic clock."""
    return (dt.datetime.now() - dt.timedelta(seconds=spent)).replace(microsecond=0), time.monotonic() - spent


def _append(wh: Warehouse, name: str, rows: list[tuple]) -> None:
    wh.spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(_path(wh, name))


@contextmanager
def stored_together(wh: Warehouse) -> Iterator[Store]:
    """Takes the audit rows of many runs and stores them in one write per table at the end, also after a failure."""
    rows: dict[str, list[tuple]] = {}
    try:
        yield lambda name, row: rows.setdefault(name, []).append(row)
    finally:
        for name, kept in rows.items():
            _append(wh, name, kept)


def _read(wh: Warehouse, name: str) -> DataFrame:
    return wh.spark.read.schema(SCHEMAS[name]).parquet(_path(wh, name))


def read_audit(wh: Warehouse) -> DataFrame:
    """One row per table load of every run, with the run it belongs to."""
    return _read(wh, "load_audit")


def read_runs(wh: Warehouse) -> DataFrame:
    """One row per run: its outcome, the table it failed at, its totals and its whole duration."""
    return _read(wh, "load_runs")


def read_rejects(wh: Warehouse) -> DataFrame:
    """Every line that a bronze load rejected, those of failed loads included."""
    return _read(wh, "rejected_lines")


def keep_rejects(wh: Warehouse, run_id: Column, table: str, rejected: DataFrame) -> None:
    """Append rejected lines (``line_no``, ``reason``, ``column_name``, ``line``) to the history of all loads."""
    rejected.select(run_id.cast("string").alias("run_id"), F.lit(table).alias("table_name"), F.col("line_no").cast("int"),
                    "reason", "column_name", "line").write.mode("append").parquet(_path(wh, "rejected_lines"))


def _error_details(exc: BaseException) -> tuple[str, str | None]:
    if isinstance(exc, PySparkException):
        return str(exc), exc.getSqlState()
    return str(exc), None


@contextmanager
def load_run(wh: Warehouse, batch: str, run_id: str | None = None, store: Store | None = None,
             spent: float = 0) -> Iterator[Run]:
    """A run of table loads: gives their ``run_id`` and records the run's outcome and duration when it ends.

    Audit rows are stored at once, or by ``store`` (see ``stored_together``).
    ``spent`` is the time in seconds that the run has already taken.
    """
    run = Run(wh, batch, run_id or uuid.uuid4().hex, store or (lambda name, row: _append(wh, name, [row])))
    started, clock = _begun(spent)
    error = None
    try:
        yield run
    except Exception as exc:
        error = str(exc)
        raise
    finally:
        loaded = [x for x in run.loads if x.status == "ok"]
        failed = next((x.table_name for x in run.loads if x.status == "failed"), None)
        run.store("load_runs", (
            run.run_id, batch, "failed" if error else "ok", failed, error, len(loaded), sum(x.rows_written or 0 for x in loaded),
            sum(x.rows_rejected or 0 for x in run.loads), started, time.monotonic() - clock))
