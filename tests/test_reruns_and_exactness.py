"""Reruns keep their rows, text is read exactly as written, and long chains stay one component."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType, TimestampNTZType

from strata.operators.graph import connected_components
from strata.plans.models import customer_orders
from strata.sources.delimited import parse_delimited


def test_numbers_and_times_are_read_as_written(spark):
    schema = StructType().add("n", IntegerType()).add("at", TimestampNTZType())
    lines = spark.createDataFrame([("10,2021-03-28 02:30:00",), ("10\r,2021-03-28 02:30:00",), ("10,2021-03-28 02:30",)], "line string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = parse_delimited(lines, "line", schema).select("n", F.col("at").cast("string"), F.col("reject_reason").isNull()).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [(10, "2021-03-28 02:30:00", True), (None, None, False), (None, None, False)]


def test_a_long_chain_is_one_component(spark):
    order = list(range(1, 300))
    random.Random(3).shuffle(order)
    chain = [0, *order]
    edges = [*zip(chain, chain[1:], strict=False), (900, 901), (902, 902)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: (r.component, r.component_size) for r in got} == {i: (0, 300) for i in chain} | {900: (900, 2), 901: (900, 2)}


def test_revenue_counts_each_line_once(spark):
    lines = [("SO1", "P", 7, "2024-01-02", 30), ("SO1", "Q", 7, "2024-01-02", 12), ("SO2", "P", 8, "2024-01-02", 5)]
    sales = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string, sls_cust_id long, day string, sls_sales int") \
        .withColumn("sls_order_dt", F.col("day").cast("date"))
    orders = customer_orders({"crm_sales_details": sales, "crm_cust_info": spark.createDataFrame([(7,)], "cst_id long")}).collect()
    assert [(r.customer_id, r.order_number, r.revenue) for r in orders] == [(7, "SO1", 42)]
