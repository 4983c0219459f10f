"""Quality and history jobs: raw-data profiles, layer reconciliation, version history.

These jobs show what cleansing must handle and prove what it did: how dirty
each raw column is, where rows are dropped or multiplied between layers, which
customers carry several versions, and how versions line up in time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import AS_OF_DEFAULT
from strata.functions.cleanse import (
    CUSTOMER_GENDER_LABELS,
    MARITAL_STATUS_LABELS,
    decode_closed,
    fold,
    trim_text,
)
from strata.operators.checks import run_checks, with_repeats
from strata.operators.joins import attach_dimension, enrich_lookup
from strata.operators.profile import column_profile, repeated_keys, union_all
from strata.operators.rows import drop_null_keys
from strata.operators.windows import surrogate_key, version_periods
from strata.plans.layers import silver_from_source, star_from_source
from strata.plans.warehouse import FACT_COLUMNS, build_star, dim_customer
from strata.schemas import TABLE_ORDER
from strata.session import checkpoint_dir
from strata.sources.extracts import read_extract

AS_OF = AS_OF_DEFAULT


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, distinct values, blanks and padded text of every column of the six raw tables."""
    return union_all([column_profile(read_extract(spark, source_dir, t), t) for t in TABLE_ORDER])


def layer_row_counts(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Row counts from bronze to silver and from silver to gold, with their differences."""
    silver = silver_from_source(spark, source_dir, as_of)
    star = build_star(silver)
    pairs = [(read_extract(spark, source_dir, t), silver[t], t) for t in TABLE_ORDER]
    pairs += [
        (silver["crm_cust_info"], star.dim_customer.rows, "dim_customer"),
        (silver["crm_prd_info"].where(F.col("prd_end_dt").isNull()), star.dim_product.rows, "dim_product"),
        (silver["crm_sales_details"], star.fact_sales, "fact_sales"),
    ]
    counted = []
    for source, target, name in pairs:
        counted.append(source.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("check_name"), F.lit("source").alias("side"), "n"))
        counted.append(target.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("check_name"), F.lit("target").alias("side"), "n"))
    counts = union_all(counted)
    out = counts.groupBy("check_name").agg(
        F.max(F.when(F.col("side") == "source", F.col("n"))).cast("long").alias("source_rows"),
        F.max(F.when(F.col("side") == "target", F.col("n"))).cast("long").alias("target_rows"))
    return out.withColumn("difference", F.col("target_rows") - F.col("source_rows"))


def repeated_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customer ids stored more than once, with rows, versions, dated rows and ties."""
    return repeated_keys(read_extract(spark, source_dir, "crm_cust_info"), "cst_id", "cst_create_date")


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of CRM customers: each cleansed version with the period it was current."""
    df = drop_null_keys(read_extract(spark, source_dir, "crm_cust_info"), ["cst_id"])
    cleansed = df.select(
        "cst_id", "cst_key",
        trim_text("cst_firstname").alias("cst_firstname"),
        trim_text("cst_lastname").alias("cst_lastname"),
        decode_closed("cst_marital_status", MARITAL_STATUS_LABELS).alias("cst_marital_status"),
        decode_closed("cst_gndr", CUSTOMER_GENDER_LABELS).alias("cst_gndr"),
        "cst_create_date",
    )
    return version_periods(cleansed, "cst_id", "cst_create_date")


def sales_with_version(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every sales line matched to the product version valid on its order date."""
    silver = silver_from_source(spark, source_dir, as_of)
    versions = silver["crm_prd_info"].select(
        fold("prd_key").alias("_pk"), "prd_id", "cat_id", F.col("prd_cost").alias("version_cost"),
        F.col("prd_start_dt").alias("version_start"), F.col("prd_end_dt").alias("version_end"))
    sales = silver["crm_sales_details"]
    in_range = (F.col("version_start").isNotNull() & (F.col("version_start") <= F.col("sls_order_dt"))
                & (F.col("version_end").isNull() | (F.col("version_end") >= F.col("sls_order_dt"))))
    joined = attach_dimension(sales, versions, fold(sales["sls_prd_key"]), F.col("_pk"), extra=in_range)
    return joined.select("sls_ord_num", "sls_prd_key", F.col("sls_order_dt").alias("order_date"), "prd_id", "cat_id",
                         "version_cost", "version_start", "version_end")


def numbered_versions(versions: DataFrame) -> DataFrame:
    """Silver product versions with ``version_key``, 1..N by product number, start date and version id.

    One key per stored version, whatever is joined to it afterwards.
    """
    order = [fold("prd_key").asc_nulls_first(), F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()]
    return surrogate_key(versions, order, "version_key")


def product_version_history(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every product version with its repaired validity period and category attributes.

    A type-2 view of the product master: one row per version (current or
    not), numbered 1..N by product number and start date, with a flag for the
    versions still current.
    """
    silver = silver_from_source(spark, source_dir, as_of)
    categories = silver["erp_px_cat_g1v2"].select("id", "cat", "subcat", "maintenance")
    versions = enrich_lookup(numbered_versions(silver["crm_prd_info"]), categories, "cat_id", "id")
    return versions.select(
        "version_key", F.col("prd_id").alias("product_id"), F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"), F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"), F.col("prd_cost").alias("cost"),
        F.col("prd_start_dt").alias("valid_from"), F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_end_dt").isNull().alias("is_current"))


def sales_by_version_key(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The sales fact keyed to the product version that was valid on the order date.

    Versions carry the keys of ``product_version_history``, so a sale meets the
    cost and attributes of its time.  Lines without a match stay, with NULL keys.
    """
    silver = silver_from_source(spark, source_dir, as_of)
    versions = numbered_versions(silver["crm_prd_info"]).select(
        "version_key", F.col("prd_id").alias("product_id"), fold("prd_key").alias("_number"),
        F.col("prd_start_dt").alias("valid_from"), F.col("prd_end_dt").alias("valid_to"))
    customers = dim_customer(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]).counted()
    day = F.col("sls_order_dt")
    valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day))
    with_version = attach_dimension(silver["crm_sales_details"], versions, fold("sls_prd_key"), F.col("_number"),
                                    extra=valid)
    keyed = attach_dimension(with_version, customers.rows.select(F.col("customer_id").alias("_id"), "customer_key"),
                             F.col("sls_cust_id"), F.col("_id"), customers.count)
    fact = {source: name for source, name in FACT_COLUMNS.items() if source not in ("sls_ord_num", "product_key")}
    return keyed.select(F.col("sls_ord_num").alias("order_number"), "version_key", "product_id",
                        *[F.col(source).alias(name) for source, name in fact.items()])


def star_checks(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Rows of the gold star that break its catalog's promises, counted per check.

    The failing rows are stored under the checkpoint folder, one folder for each
    view, with the names of the checks they fail.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/strata-checks-{uuid.uuid4().hex}"
    star = star_from_source(spark, source_dir, as_of)
    customers = with_repeats(star.dim_customer.rows, F.col("customer_id"), "repeated")
    products = with_repeats(star.dim_product.rows, fold("product_number"), "repeated")
    amount, day = F.col("sales_amount"), F.col("order_date")
    product = F.col("quantity").cast("long") * F.col("price")
    results = run_checks(customers, {"customer_unique": F.col("repeated")}, f"{folder}/dim_customer") \
        + run_checks(products, {"product_unique": F.col("repeated")}, f"{folder}/dim_product") \
        + run_checks(star.fact_sales, {
            "customer_known": F.col("customer_key").isNull(),
            "product_known": F.col("product_key").isNull(),
            "amount": amount.isNull() | product.isNull() | (amount != product),
            "order_date": day.isNull(),
            "date_sequence": (day > F.col("shipping_date")) | (day > F.col("due_date")),
        }, f"{folder}/fact_sales")
    return spark.createDataFrame(results, "check_name string, rows_checked bigint, rows_failed bigint")
