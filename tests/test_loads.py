"""Loads of delimited source files into bronze and silver: rejects, refresh safety, audit."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.plans.audit import read_audit, read_rejects, read_runs
from strata.plans.loads import (
    LoadError,
    load_bronze,
    load_bronze_table,
    load_silver,
    publish_gold,
    warehouse_counts,
)
from strata.plans.warehouse import build_star
from strata.schemas import BRONZE, SOURCE_FILES, TABLE_ORDER
from strata.sources.delimited import read_delimited
from strata.sources.extracts import read_extracts
from strata.sources.tables import WRITERS, Warehouse, define_table, full_refresh, init_layers, open_files, scan_table

HEADERS = {t: ",".join(f.name for f in BRONZE[t].fields) for t in TABLE_ORDER}
# Small made-up extracts, one per source file.
ROWS = {
    "crm_cust_info": ["11000,CR00011000, Ana ,Diaz,S,F,2024-01-05", "11001,CR00011001,Bo,Old,M,M,",
                      ",CR0,No,Key,S,F,2024-01-01"],
    "crm_prd_info": ["1,BI-RO-R100,Road bike,100,R,2020-01-01 00:00:00,",
                     "2,AC-HE-H1,Helmet,,S,2021-01-01 08:30:00,2020-01-01 00:00:00"],
    "crm_sales_details": ["SO1,R100,11000,20240229,20240301,20240310,20,2,10",
                          "SO2,H1,11001,20240101,20240105,20240110,5,1,5",
                          "SO3,ZZ9,11001,20240101,20240105,20240110,5,1,5"],
    "erp_cust_az12": ["CU00011000,1971-10-06,F", "CU00011001,2030-01-01, m "],
    "erp_loc_a101": ["CU-00011000,DE", "CU-00011001, France"],
    "erp_px_cat_g1v2": ["BI_RO,Bikes,Road,Yes", "AC_HE,Accessories,Helmets,No"],
}


def write_file(root: str, relative: str, lines: list[str], end: str = "\n") -> str:
    path = os.path.join(root, relative)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(end.join(lines) + end)
    return path


def write_sources(root: str, skip: tuple[str, ...] = ()) -> str:
    for t in TABLE_ORDER:
        if t not in skip:
            write_file(root, SOURCE_FILES[t], [HEADERS[t], *ROWS[t]])
    return root


@pytest.fixture()
def warehouse(spark, scratch):
    return Warehouse(spark, os.path.join(scratch, "wh"), prefix=f"t{os.path.basename(scratch).replace('-', '_')}")


def test_delimited_lines_keep_quotes_padding_and_read_empty_as_null(spark, scratch):
    # Made-up lines: a quoted field, an empty field, Windows line ends.
    path = write_file(scratch, "f.csv", ["id,name,note", '1,"q", pad ', "2,,x", "3,a,b,c", "x,a,b"], end="\r\n")
    schema = StructType([StructField("id", LongType()), StructField("name", StringType()),
                         StructField("note", StringType())])
    rows = {r.line: r for r in read_delimited(spark, path, schema).collect()}
    assert len(rows) == 4
    assert (rows['1,"q", pad '].name, rows['1,"q", pad '].note) == ('"q"', " pad ")
    assert rows["2,,x"].name is None and rows["2,,x"].reject_reason is None
    assert rows["3,a,b,c"].reject_reason == "wrong field count"
    assert rows["x,a,b"].reject_reason == "id not a valid bigint" and rows["x,a,b"].id is None


def test_header_only_file_loads_an_empty_table(spark, scratch, warehouse):
    path = write_file(scratch, "empty.csv", [HEADERS["erp_loc_a101"]])
    init_layers(warehouse)
    define_table(warehouse, "bronze", "erp_loc_a101", BRONZE["erp_loc_a101"])
    record = load_bronze_table(warehouse, "erp_loc_a101", path)
    table = scan_table(warehouse, "bronze", "erp_loc_a101")
    assert record.rows_written == 0 and table.count() == 0
    assert table.schema.simpleString() == BRONZE["erp_loc_a101"].simpleString()


def test_reject_budget_and_failed_refresh_keeps_old_rows(spark, scratch, warehouse):
    init_layers(warehouse)
    define_table(warehouse, "bronze", "erp_loc_a101", BRONZE["erp_loc_a101"])
    first = write_file(scratch, "a/loc.csv", [HEADERS["erp_loc_a101"], "CU-00000001,DE"])
    load_bronze_table(warehouse, "erp_loc_a101", first)
    ids = StructType([StructField("cst_id", LongType()), StructField("cst_key", StringType())])
    ten = [f"x{i},K" for i in range(10)]
    ok_path = write_file(scratch, "b/ids.csv", ["cst_id,cst_key", "1,A", *ten])
    parsed = read_delimited(spark, ok_path, ids)
    assert parsed.where(F.col("reject_reason").isNotNull()).count() == 10
    eleven = [f"CU-0000000{i},X,extra" for i in range(11)]
    bad = write_file(scratch, "c/loc.csv", [HEADERS["erp_loc_a101"], "CU-00000002,US", *eleven])
    with pytest.raises(LoadError):
        load_bronze_table(warehouse, "erp_loc_a101", bad)
    kept = scan_table(warehouse, "bronze", "erp_loc_a101").collect()
    assert [(r.cid, r.cntry) for r in kept] == [("CU-00000001", "DE")]
    ten_bad = write_file(scratch, "d/loc.csv", [HEADERS["erp_loc_a101"], "CU-00000003,US", *eleven[:10]])
    record = load_bronze_table(warehouse, "erp_loc_a101", ten_bad)
    assert (record.rows_written, record.rows_rejected) == (1, 10)
    audit = read_audit(warehouse).groupBy("status").count().collect()
    assert {r.status: r["count"] for r in audit} == {"ok": 2, "failed": 1}
    runs = {(r.status, r.failed_table, r.tables_loaded, r.rows_loaded, r.rows_rejected) for r in read_runs(warehouse).collect()}
    assert runs == {("ok", None, 1, 1, 0), ("failed", "erp_loc_a101", 0, 0, 11), ("ok", None, 1, 1, 10)}
    rejects = read_rejects(warehouse)
    assert rejects.count() == 21 and rejects.where((F.col("reason") == "field_count") & F.col("column_name").isNull()).count() == 21
    assert rejects.join(read_audit(warehouse), "run_id").where("status = 'failed'").count() == 11


def test_full_refresh_replaces_and_survives_a_failed_write(spark, warehouse):
    init_layers(warehouse)
    define_table(warehouse, "bronze", "erp_loc_a101", BRONZE["erp_loc_a101"])
    rows = spark.createDataFrame([("1", "A"), ("2", "B")], BRONZE["erp_loc_a101"])
    for _ in range(2):
        assert full_refresh(warehouse, rows, "bronze", "erp_loc_a101") == 2
    broken = rows.repartition(2).withColumn(
        "cntry", F.when(F.spark_partition_id() == 1, F.raise_error(F.lit("boom")).cast("string"))
        .otherwise(F.col("cntry")))
    with pytest.raises(Exception):
        full_refresh(warehouse, broken, "bronze", "erp_loc_a101")
    assert sorted(tuple(r) for r in scan_table(warehouse, "bronze", "erp_loc_a101").collect()) == [("1", "A"), ("2", "B")]


def test_missing_file_stops_the_batch_and_rerun_completes(spark, scratch, warehouse):
    root = write_sources(os.path.join(scratch, "src"), skip=("crm_sales_details",))
    with pytest.raises(LoadError):
        load_bronze(warehouse, root)
    counts = {t: scan_table(warehouse, "bronze", t).count() for t in TABLE_ORDER}
    assert counts["crm_cust_info"] == 3 and counts["crm_prd_info"] == 2
    assert all(counts[t] == 0 for t in TABLE_ORDER[2:])
    failed = read_audit(warehouse).where(F.col("status") == "failed").collect()
    assert len(failed) == 1 and failed[0].table_name == "crm_sales_details" and failed[0].error_message
    write_sources(root)
    load_bronze(warehouse, root)
    load_bronze(warehouse, root)
    assert {t: scan_table(warehouse, "bronze", t).count() for t in TABLE_ORDER} == {t: len(ROWS[t]) for t in TABLE_ORDER}


def test_silver_and_gold_over_loaded_bronze(spark, scratch, warehouse):
    root = write_sources(os.path.join(scratch, "src"))
    load_bronze(warehouse, root)
    loads = load_silver(warehouse, "2025-01-01 00:00:00")
    assert [(x.table_name, x.rows_read, x.rows_written) for x in loads][0] == ("crm_cust_info", 3, 2)
    publish_gold(warehouse)
    counts = {(r.layer, r.table_name): r.row_count for r in warehouse_counts(warehouse).collect()}
    plan = warehouse_counts(warehouse)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(f"{warehouse.qualified('silver', 'crm_sales_details')}[") == 2  # for its own count and for the fact
    assert counts[("gold", "dim_customer")] == 2
    assert counts[("gold", "fact_sales")] == 3
    assert counts[("check", "orphans")] == 1
    columns = spark.catalog.listColumns(warehouse.qualified("gold", "dim_customer"))
    assert all(c.description for c in columns) and len(columns) == 10


def test_published_views_show_reloaded_silver_rows(spark, scratch, warehouse, sf0001, odd):
    for folder in (sf0001, odd):
        load_silver(warehouse, bronze=read_extracts(spark, folder))
        if folder == sf0001:
            publish_gold(warehouse)  # only once: the views follow the second load by themselves
        star = build_star({t: scan_table(warehouse, "silver", t) for t in TABLE_ORDER})
        for view, want in [("dim_customer", star.dim_customer.rows), ("dim_product", star.dim_product.rows),
                           ("fact_sales", star.fact_sales)]:
            got = scan_table(warehouse, "gold", view)
            assert got.schema.simpleString() == want.schema.simpleString()
            assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_loads_refuse_a_session_without_ansi_mode(spark, warehouse):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(LoadError, match="ansi"):
            load_silver(warehouse)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_open_files_changes_the_session_only_for_its_write(spark):
    before = spark.conf.get(WRITERS)
    with pytest.raises(ValueError), open_files(spark, 7):
        assert spark.conf.get(WRITERS) == "7"
        raise ValueError
    assert spark.conf.get(WRITERS) == before
