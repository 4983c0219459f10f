"""Delivery-feed validation and merge, estimators, samples, basket pairs and components."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import functions as F

from strata.operators.graph import co_occurring_pairs, connected_components
from strata.operators.merge import merge_lines
from strata.operators.sketches import heavy_hitters, stratified_sample

T0 = dt.datetime(2024, 7, 2, 5, 0)
HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"


def _file(name, at, lines):
    return [(name, at, i + 1, text) for i, text in enumerate([HEADER, *lines])]


def test_merge_replaces_every_base_row_of_a_changed_key(spark):
    cols = ["sls_ord_num", "sls_prd_key", "v"]
    base = spark.createDataFrame([("SO1", "A", 1), ("SO1", "A", 1), ("so1", "a ", 2), ("SO2", "B", 3),
                                  ("SO3", None, 4)], "sls_ord_num string, sls_prd_key string, v int")
    changes = spark.createDataFrame([
        ("SO1", "A", 10, T0, "f1", 2), ("SO1", "a", 11, T0 + dt.timedelta(days=1), "f0", 1),
        ("SO3", None, 40, T0, "f1", 3),
    ], "sls_ord_num string, sls_prd_key string, v int, delivered_at timestamp_ntz, file_name string, line_no int")
    merged = merge_lines(base, changes, cols)
    got = sorted((r.sls_ord_num, r.sls_prd_key, r.v, r.source) for r in merged.collect())
    assert got == [("SO1", "a", 11, "feed"), ("SO2", "B", 3, "base"), ("SO3", None, 40, "feed")]
    again = merge_lines(merged.drop("source"), changes, cols)
    assert sorted(tuple(r) for r in again.drop("source").collect()) == sorted(tuple(r) for r in merged.drop("source").collect())


def _exact(source_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW s AS SELECT * FROM read_parquet('{source_dir}/crm_sales_details.parquet')")
    return con.execute(sql).fetchall()


def test_heavy_hitters_match_brute_force(spark):
    keys = ["hot"] * 300 + ["warm"] * 30 + [f"k{i}" for i in range(1000)] + [None] * 50
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.key: r["count"] for r in heavy_hitters(df, F.col("k"), share=0.01).collect()}
    n = len([k for k in keys if k is not None])
    assert got["hot"] == 300 and got["warm"] == 30
    assert all(c >= 0.01 * n for c in got.values())


def test_stratified_sample_is_exact_and_repeatable(spark):
    rows = [("a", i) for i in range(1000)] + [("b", i) for i in range(30)] + [(None, i) for i in range(5)]
    df = spark.createDataFrame(rows, "s string, v int")
    one = stratified_sample(df, "s", 0.01, seed=3).collect()
    counts = {}
    for r in one:
        counts[r.s] = counts.get(r.s, 0) + 1
    assert counts == {"a": 10, "b": 1, None: 1}
    two = stratified_sample(df.repartition(7), "s", 0.01, seed=3).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, two), key=str)
    other = stratified_sample(df, "s", 0.01, seed=4).collect()
    assert sorted(map(tuple, one), key=str) != sorted(map(tuple, other), key=str)


def test_pairs_and_components_match_brute_force(spark):
    baskets = [("o1", "A"), ("o1", "B"), ("o1", "B"), ("o2", "A"), ("o2", "B"), ("o2", "C"), ("o3", "C"),
               ("o3", "D"), ("o4", "C"), ("o4", "D"), ("o5", "E"), ("o5", None)]
    df = spark.createDataFrame(baskets, "b string, i string")
    pairs = {(r.item_a, r.item_b): r.baskets_together for r in co_occurring_pairs(df, "b", "i", 2).collect()}
    assert pairs == {("A", "B"): 2, ("C", "D"): 2}
    edges = spark.createDataFrame([("A", "B"), ("B", "C"), ("X", "Y"), ("C", "D"), ("D", "E"), ("E", "F")],
                                  "u string, v string")
    comp = {r.node: (r.component, r.component_size) for r in connected_components(edges, "u", "v").collect()}
    assert comp == {**{n: ("A", 6) for n in "ABCDEF"}, "X": ("X", 2), "Y": ("X", 2)}
