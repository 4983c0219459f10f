"""Merging deliveries into stored silver sales: only touched parts change, and reruns change nothing."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from strata.operators.windows import disjoint_periods
from strata.plans.loads import ensure_tables
from strata.schemas import SILVER
from strata.sources.tables import  fresh_warehouse, full_refresh, scan_table


def test_sales_are_written_by_the_tasks_that_read_them(spark):
    wh = fresh_warehouse(spark)
    ensure_tables(wh)
    # Made-up orders; the customer is the number of the task that reads the line.
    sales = spark.range(0, 200, 1, 3).select(*[
        (F.spark_partition_id() if f.name == "sls_cust_id" else F.concat(F.lit("SO"), "id") if f.name == "sls_ord_num" else F.lit(None))
        .cast(f.dataType).alias(f.name) for f in SILVER["crm_sales_details"].fields])
    assert full_refresh(wh, sales, "silver", "crm_sales_details") == 200
    stored = scan_table(wh, "silver", "crm_sales_details").groupBy(F.input_file_name()).agg(F.count_distinct("sls_cust_id").alias("tasks"))
    assert {r.tasks for r in stored.collect()} == {1}


def test_overlapping_versions_leave_one_for_each_day(spark):
    rng, day = random.Random(2), "date_add(DATE'2024-01-01', {})"
    made = []
    for i in range(200):
        start = rng.choice([None, *range(40)])
        made.append((i, f"k{i % 7}", start, rng.choice([None, (start or 0) + rng.randrange(-3, 15)])))
    versions = spark.createDataFrame(made, "id int, k string, a int, b int").selectExpr(
        "id", "k", f"{day.format('a')} AS a", f"{day.format('b')} AS b")
    periods = disjoint_periods(versions, F.col("k"), "a", "b", "id")
    days = spark.range(60).selectExpr(f"{day.format('CAST(id AS INT)')} AS day", "id AS n")
    got = {}
    for r in periods.join(days, F.col("day").between(F.col("valid_from"), F.col("valid_to"))).collect():
        assert (r.key, r.n) not in got
        got[r.key, r.n] = r.id
    want = {}
    for k in range(7):
        for n in range(60):
            valid = [(a, i) for i, key, a, b in made if key == f"k{k}" and a is not None and a <= n and (b is None or b >= n)]
            if valid:
                want[f"k{k}", n] = max(valid)[1]
    assert got == want
