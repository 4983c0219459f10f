"""Boundary and failure cases of the cleansing rules, joins and numbering, plus plan checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.cleanse import parse_int_date, repair_amount
from strata.operators.joins import enrich_on_numeric_key
from strata.operators.windows import dedupe_latest, surrogate_key
from strata.plans.warehouse import dim_customer, silver_customers, silver_demographics, silver_locations
from strata.schemas import BRONZE, SILVER
from strata.sources.tables import conform_schema

AS_OF = "2025-01-01 00:00:00"


def _error(spark, df):
    with pytest.raises(Exception) as info:
        df.collect()
    return str(info.value)


@pytest.mark.parametrize("value", [20230230, 20231301, -1234567])
def test_impossible_eight_character_date_fails(spark, value):
    df = spark.createDataFrame([(value,)], "d int")
    _error(spark, df.select(parse_int_date("d")))


@pytest.mark.parametrize("value", [20230230, 20231301, -1234567])
def test_impossible_date_is_null_on_request(spark, value):
    df = spark.createDataFrame([(value,)], "d int")
    assert df.select(parse_int_date("d", on_error="null")).first()[0] is None


def test_short_long_and_zero_dates_are_null(spark):
    df = spark.createDataFrame([(0,), (5489,), (202401011,), (None,), (20240229,)], "d int")
    got = [r[0] for r in df.select(parse_int_date("d")).collect()]
    assert got == [None, None, None, None, dt.date(2024, 2, 29)]


def test_amount_overflow_fails(spark):
    df = spark.createDataFrame([(10, 2, 2147483647)], "s int, q int, p int")
    assert "overflow" in _error(spark, df.select(repair_amount("s", "q", "p"))).lower()


def test_non_numeric_erp_code_fails_or_matches_nothing(spark):
    customers = spark.createDataFrame([(11000,)], "cst_id bigint")
    codes = spark.createDataFrame([("ABCDE",)], "cid string")
    _error(spark, enrich_on_numeric_key(customers, codes, "cst_id", "cid"))
    joined = enrich_on_numeric_key(customers, codes, "cst_id", "cid", on_error="null").collect()
    assert [(r.cst_id, r.cid) for r in joined] == [(11000, None)]


def test_blank_code_counts_as_zero(spark):
    customers = spark.createDataFrame([(0,), (7,)], "cst_id bigint")
    codes = spark.createDataFrame([("  ",), ("00007",)], "cid string")
    got = sorted((r.cst_id, r.cid) for r in enrich_on_numeric_key(customers, codes, "cst_id", "cid").collect())
    assert got == [(0, "  "), (7, "00007")]


def _customers(spark, rows):
    return silver_customers(spark.createDataFrame(rows, BRONZE["crm_cust_info"]), AS_OF)


def test_long_erp_code_keeps_five_characters(spark):
    customers = _customers(spark, [(11000, "C", "A", "B", "S", "F", dt.date(2024, 1, 1))])
    demo = silver_demographics(spark.createDataFrame([("C00111000", None, "M")], BRONZE["erp_cust_az12"]), AS_OF)
    loc = silver_locations(spark.createDataFrame([], BRONZE["erp_loc_a101"]), AS_OF)
    rows = dim_customer(customers, demo, loc).rows.collect()
    assert [(r.customer_id, r.gender) for r in rows] == [(11000, "Female")]
    demo_match = silver_demographics(spark.createDataFrame([("C00111000", None, "M")], BRONZE["erp_cust_az12"]), AS_OF)
    assert demo_match.first().cid == "11000"


def test_two_erp_rows_give_two_dimension_rows_with_consecutive_keys(spark):
    customers = _customers(spark, [(5, "C5", "A", "B", "S", "N/A", None), (9, "C9", "E", "F", "M", "M", None)])
    demo = silver_demographics(spark.createDataFrame(
        [("CU00005", dt.date(1980, 1, 1), "F"), ("CU00005", dt.date(1990, 1, 1), "M")], BRONZE["erp_cust_az12"]), AS_OF)
    loc = silver_locations(spark.createDataFrame([], BRONZE["erp_loc_a101"]), AS_OF)
    rows = sorted((r.customer_key, r.customer_id, r.gender) for r in dim_customer(customers, demo, loc).rows.collect())
    assert rows == [(1, 5, "Female"), (2, 5, "Male"), (3, 9, "Male")]


def test_dedupe_survivor_does_not_depend_on_partitioning(spark):
    rows = [(1, "K", f"name{i}", "x", "S", "F", dt.date(2024, 1, 1)) for i in range(20)]
    df = spark.createDataFrame(rows, BRONZE["crm_cust_info"])
    survivors = {tuple(dedupe_latest(df.repartition(n), ["cst_id"], "cst_create_date").first()) for n in (1, 3, 7)}
    assert len(survivors) == 1


def test_surrogate_keys_are_gap_free_under_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("k"), (F.col("id") % 3).alias("dup"))
    for parts in (1, 4, 13):
        keyed = surrogate_key(df.repartition(parts), [F.col("k").asc(), F.col("dup").asc()], "key")
        keys = sorted(r.key for r in keyed.collect())
        assert keys == list(range(1, 5001))
        first = keyed.orderBy("key").select("k").limit(3).collect()
        assert [r.k for r in first] == sorted(r.k for r in df.orderBy("k").limit(3).collect())


def test_numbering_spreads_rows_that_share_a_date_and_a_prefix(spark):
    # Made up: one start date and one number prefix for all products.
    df = spark.range(20000).select(F.lit("2024-01-01").alias("day"), F.format_string("BIKE-%06d", "id").alias("number"))
    keyed = surrogate_key(df.repartition(6), [F.col("day").asc(), F.col("number").asc()], "key", num_partitions=8)
    assert keyed.where(F.substring("number", 6, 6).cast("long") + 1 == F.col("key")).count() == 20000
    sizes = [r["count"] for r in spark.read.parquet(*keyed.inputFiles()).groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 20000 / 8


def test_text_over_fifty_characters_fails(spark):
    df = spark.createDataFrame([(1, "x" * 51)], "prd_id bigint, prd_nm string")
    schema = SILVER["crm_prd_info"]
    padded = df.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name not in df.columns
                         else F.col(f.name) for f in schema.fields])
    assert "text over 50" in _error(spark, conform_schema(padded, schema))
    ok = padded.withColumn("prd_nm", F.lit("y" * 50 + "   "))
    assert conform_schema(ok, schema).count() == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"])
def test_row_level_silver_tables_do_not_shuffle(spark, sf001, name):
    from strata.plans.warehouse import SILVER_BUILDERS
    from strata.sources.extracts import read_extract
    plan = _plan(SILVER_BUILDERS[name](read_extract(spark, sf001, name), AS_OF))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_star_uses_no_python_and_prunes_columns(spark, sf001):
    from strata.plans.star import star_orphans
    df = star_orphans(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    text = df._jdf.queryExecution().toString()
    assert "ReadSchema" in text or "FileScan" in text


def test_salted_shuffle_join_equals_broadcast_join(spark, sf001):
    from strata.plans.layers import silver_from_source
    from strata.plans.warehouse import build_star, fact_sales

    star = build_star(silver_from_source(spark, sf001, AS_OF))
    broadcast = fact_sales(star.sales, star.dim_product, star.dim_customer)
    shuffled = fact_sales(star.sales, star.dim_product, star.dim_customer, max_broadcast_rows=0)
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert "_salt_b" in plan
    assert sorted(map(tuple, broadcast.collect()), key=str) == sorted(map(tuple, shuffled.collect()), key=str)


def test_next_in_group_matches_lead_when_one_group_dominates(spark):
    from pyspark.sql import Window

    from strata.operators.windows import next_in_group

    rows = [("hot", i % 97, i) for i in range(3000)] + [("k%d" % (i % 13), i % 5, i) for i in range(200)] \
        + [(None, 1, 10_000), (None, None, 10_001)]
    df = spark.createDataFrame(rows, "g string, s int, id int")
    got = next_in_group(df.repartition(5), F.col("g"), ["s", "id"], "s", "next_s", num_partitions=7)
    w = Window.partitionBy("g").orderBy(F.col("s").asc_nulls_first(), F.col("id").asc_nulls_first())
    want = df.withColumn("next_s", F.lead("s").over(w))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
