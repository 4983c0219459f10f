"""Replayed bronze loads against a plain reading of the archived lines."""

from __future__ import annotations

import datetime as dt
import re

import duckdb
import pytest

from strata.plans.archive import replay_loads
from strata.plans.audit import read_audit, read_rejects, read_runs
from strata.schemas import ARCHIVE_LINES, BRONZE, TABLE_ORDER
from strata.sources.tables import data_files, fresh_warehouse, scan_table

RANGES = {"int": 1 << 31, "bigint": 1 << 63}
FORMATS = {"date": ("%Y-%m-%d", r"\d{4}-\d\d-\d\d"), "timestamp_ntz": ("%Y-%m-%d %H:%M:%S", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")}


def converts(text: str, kind: str) -> bool:
    if text == "" or kind == "string":
        return True
    if kind in RANGES:
        return re.fullmatch("-?[0-9]+", text) is not None and -RANGES[kind] <= int(text) < RANGES[kind]
    form, shape = FORMATS[kind]
    if not re.fullmatch(shape, text, re.ASCII):
        return False
    try:
        dt.datetime.strptime(text, form)
    except ValueError:
        return False
    return True


def fault(line: str, table: str) -> tuple[str, str | None] | None:
    fields = line.split(",")
    if len(fields) != len(BRONZE[table].fields):
        return "field_count", None
    for text, f in zip(fields, BRONZE[table].fields, strict=True):
        if len(text) > 50:
            return "too_long", f.name
        if not converts(text, f.dataType.simpleString()):
            return "not_convertible", f.name
    return None


def replayed_plainly(lines: list[tuple]) -> tuple[set, set, dict]:
    files = {}
    for load_id, table, line_no, line in lines:
        files.setdefault((load_id, table), []).append((line_no, line))
    runs, rejects, rows = set(), set(), dict.fromkeys(TABLE_ORDER, 0)
    for load_id in sorted({k[0] for k in files}):
        loaded, total, rejected, failed = 0, 0, 0, None
        for table in TABLE_ORDER:
            data = [(n, x.removesuffix("\r")) for n, x in files.get((load_id, table), []) if n != 1]
            data = [(n, x) for n, x in data if x]
            bad = {(load_id, table, n, *fault(x, table), x) for n, x in data if fault(x, table)}
            rejects |= bad
            rejected += len(bad)
            if (load_id, table) not in files or len(bad) > 10:
                failed = table
                break
            rows[table] = len(data) - len(bad)
            loaded, total = loaded + 1, total + rows[table]
        runs.add((load_id, "failed" if failed else "ok", failed, loaded, total, rejected))
    return runs, rejects, rows


@pytest.mark.parametrize("folder", ["sf0001"])
def test_replayed_loads_equal_a_plain_reading(spark, request, folder):
    path = f"{request.getfixturevalue(folder)}/extract_file_lines.parquet"
    runs, rejects, rows = replayed_plainly(duckdb.sql(
        f"SELECT DISTINCT load_id, table_name, line_no, line FROM read_parquet('{path}')").fetchall())
    wh = fresh_warehouse(spark)
    replay_loads(wh, spark.read.schema(ARCHIVE_LINES).parquet(path))
    recorded = read_runs(wh).collect()
    assert {(int(r.run_id), r.status, r.failed_table, r.tables_loaded, r.rows_loaded, r.rows_rejected) for r in recorded} == runs
    assert len(recorded) == len(runs) and all(r.seconds >= 0 and (r.error_message is None) == (r.status == "ok") for r in recorded)
    kept = read_rejects(wh).collect()
    assert {(int(r.run_id), *r[1:]) for r in kept} == rejects and len(kept) == len(rejects)
    assert {t: scan_table(wh, "bronze", t).count() for t in TABLE_ORDER} == rows
    assert read_audit(wh).join(read_runs(wh), "run_id").count() == read_audit(wh).count()


def test_jobs_do_not_grow_with_the_number_of_loads(spark):
    # Made-up archive: files with a header and one category line; the other five tables hold a header only.
    def jobs(n: int) -> int:
        lines = [(load, t, 1, "header") for load in range(1, n + 1) for t in TABLE_ORDER]
        lines += [(load, "erp_px_cat_g1v2", 2, f"AC_{load},Accessories,Helmets,Yes") for load in range(1, n + 1)]
        archive = spark.createDataFrame(lines, ARCHIVE_LINES).coalesce(1)
        wh = fresh_warehouse(spark)
        spark.sparkContext.setJobGroup(wh.prefix, "replay")
        replay_loads(wh, archive)
        count = len(spark.sparkContext.statusTracker().getJobIdsForGroup(wh.prefix))
        spark.sparkContext.setJobGroup("tests", "tests")
        assert [(r.status, r.tables_loaded, r.rows_loaded) for r in read_runs(wh).collect()] == [("ok", 6, 1)] * n
        assert [r.id for r in scan_table(wh, "bronze", "erp_px_cat_g1v2").collect()] == [f"AC_{n}"]
        return count

    assert 0 < jobs(12) <= jobs(2) + 2


def test_files_do_not_grow_with_the_number_of_loads(spark):
    # Made-up archive: 40 loads with one category line each; the last one has eleven lines that are too short.
    lines = [(load, t, 1, "header") for load in range(1, 41) for t in TABLE_ORDER]
    lines += [(load, "erp_px_cat_g1v2", 2, f"AC_{load},Accessories,Helmets,Yes") for load in range(1, 41)]
    lines += [(40, "erp_px_cat_g1v2", n, "AC_40") for n in range(3, 14)]
    wh = fresh_warehouse(spark)
    replay_loads(wh, spark.createDataFrame(lines, ARCHIVE_LINES))
    assert 0 < len(data_files(wh, "bronze", "erp_px_cat_g1v2")) < 40
    assert [r.id for r in scan_table(wh, "bronze", "erp_px_cat_g1v2").collect()] == ["AC_39"]
    assert read_rejects(wh).count() == 11
