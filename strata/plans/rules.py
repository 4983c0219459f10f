"""Jobs that show one cleansing rule or operator at work on the raw tables.

Each job reports the raw value beside the cleansed one, so a data team can
review what a rule does to the values that actually occur.  Rules applied to
value domains (codes, dates, amounts) report one row per distinct raw value;
the distinct step runs before the rule and is pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import AS_OF_DEFAULT
from strata.functions.cleanse import (
    CUSTOMER_GENDER_LABELS,
    ERP_GENDER_LABELS,
    MARITAL_STATUS_LABELS,
    PRODUCT_LINE_LABELS,
    decode_closed,
    decode_open,
    fill_missing,
    key_prefix,
    key_remainder,
    key_suffix,
    normalize_country,
    null_if_future,
    parse_int_date,
    prefer_source,
    repair_amount,
    repair_price,
    suffix_as_id,
    to_day,
    trim_text,
)
from strata.operators.joins import enrich_lookup as lookup_join
from strata.operators.joins import enrich_on_numeric_key, resolve_keys
from strata.operators.rows import current_versions, drop_null_keys, project_rename
from strata.operators.windows import dedupe_latest, repair_validity, surrogate_key
from strata.plans.layers import silver_from_source
from strata.plans.warehouse import (
    customer_enrichment,
    dim_customer,
    dim_product,
    silver_customers,
    silver_products,
)
from strata.sources.extracts import read_extract

AS_OF = AS_OF_DEFAULT


def trimmed_customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM first and last names before and after removing outer spaces."""
    df = read_extract(spark, source_dir, "crm_cust_info")
    return df.select(
        "cst_id",
        F.col("cst_firstname").alias("raw_firstname"),
        trim_text("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("raw_lastname"),
        trim_text("cst_lastname").alias("last_name"),
    )


def validity_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product validity timestamps cut to calendar dates, without repair."""
    df = read_extract(spark, source_dir, "crm_prd_info")
    return df.select("prd_id", to_day("prd_start_dt").alias("start_date"), to_day("prd_end_dt").alias("end_date"))


def closed_code_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct marital status, CRM gender and product line code with its label."""
    cust = read_extract(spark, source_dir, "crm_cust_info")
    prd = read_extract(spark, source_dir, "crm_prd_info")
    domains = [
        (cust, "cst_marital_status", "marital_status", MARITAL_STATUS_LABELS),
        (cust, "cst_gndr", "gender", CUSTOMER_GENDER_LABELS),
        (prd, "prd_line", "product_line", PRODUCT_LINE_LABELS),
    ]
    parts = [
        df.select(F.col(column).alias("raw_code")).distinct()
        .select(F.lit(domain).alias("domain"), "raw_code", decode_closed("raw_code", labels).alias("decoded"))
        for df, column, domain, labels in domains
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def erp_gender_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct ERP gender spelling with its normalised value."""
    df = read_extract(spark, source_dir, "erp_cust_az12")
    return df.select(F.col("gen").alias("raw_gen")).distinct() \
        .select("raw_gen", decode_open("raw_gen", ERP_GENDER_LABELS).alias("gender"))


def country_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct ERP country entry with its standardised value."""
    df = read_extract(spark, source_dir, "erp_loc_a101")
    return df.select(F.col("cntry").alias("raw_country")).distinct() \
        .select("raw_country", normalize_country("raw_country").alias("country"))


def category_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category id of each product version, from the start of its key."""
    df = read_extract(spark, source_dir, "crm_prd_info")
    return df.select("prd_id", "prd_key", key_prefix("prd_key").alias("cat_id"))


def product_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product number of each product version, from the rest of its key."""
    df = read_extract(spark, source_dir, "crm_prd_info")
    return df.select("prd_id", F.col("prd_key").alias("raw_key"), key_remainder("prd_key").alias("product_number"))


def customer_code_suffixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ERP customer codes with the five-character suffix carrying the CRM id."""
    parts = []
    for name in ("erp_cust_az12", "erp_loc_a101"):
        df = read_extract(spark, source_dir, name)
        parts.append(df.select(F.lit(name).alias("source"), "cid").distinct())
    codes = parts[0].unionByName(parts[1])
    suffix = key_suffix("cid")
    return codes.select("source", "cid", suffix.alias("suffix"), suffix_as_id(suffix).alias("customer_id"))


def filled_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product costs with missing values replaced by zero."""
    df = read_extract(spark, source_dir, "crm_prd_info")
    return df.select("prd_id", F.col("prd_cost").alias("raw_cost"), fill_missing("prd_cost", 0).alias("cost"))


def parsed_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct non-NULL integer date of the sales lines with its parsed date."""
    df = read_extract(spark, source_dir, "crm_sales_details")
    values = df.select(F.explode(F.array("sls_order_dt", "sls_ship_dt", "sls_due_dt")).alias("raw_value"))
    distinct = values.where(F.col("raw_value").isNotNull()).distinct()
    return distinct.select("raw_value", parse_int_date("raw_value").alias("parsed"))


def checked_birthdates(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every distinct ERP birth date, cleared when it lies after the load time."""
    df = read_extract(spark, source_dir, "erp_cust_az12")
    distinct = df.select(F.col("bdate").alias("raw_bdate")).where(F.col("raw_bdate").isNotNull()).distinct()
    return distinct.select("raw_bdate", null_if_future("raw_bdate", as_of).alias("birthdate"))


def _amount_triples(spark: SparkSession, source_dir: str) -> DataFrame:
    df = read_extract(spark, source_dir, "crm_sales_details")
    return df.select(F.col("sls_sales").alias("raw_sales"), F.col("sls_quantity").alias("raw_quantity"),
                     F.col("sls_price").alias("raw_price")).distinct()


def repaired_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct (amount, quantity, price) of the sales lines with the repaired amount."""
    t = _amount_triples(spark, source_dir)
    return t.select("raw_sales", "raw_quantity", "raw_price",
                    repair_amount("raw_sales", "raw_quantity", "raw_price").alias("sales_amount"))


def repaired_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct (amount, quantity, price) of the sales lines with the repaired price."""
    t = _amount_triples(spark, source_dir)
    return t.select("raw_sales", "raw_quantity", "raw_price",
                    repair_price("raw_sales", "raw_quantity", "raw_price").alias("price"))


def gender_survivorship(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every distinct (CRM gender, ERP gender) pair of the customer join with the surviving value."""
    silver = silver_from_source(spark, source_dir, as_of)
    demo = silver["erp_cust_az12"].select(F.col("cid").alias("demo_cid"), F.col("gen").alias("erp_gender"))
    joined = enrich_on_numeric_key(silver["crm_cust_info"], demo, "cst_id", "demo_cid")
    pairs = joined.select(F.col("cst_gndr").alias("crm_gender"), "erp_gender").distinct()
    return pairs.select("crm_gender", "erp_gender", prefer_source("crm_gender", "erp_gender").alias("gender"))


def latest_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One whole raw row per CRM customer id: the newest by creation date."""
    df = read_extract(spark, source_dir, "crm_cust_info")
    return dedupe_latest(drop_null_keys(df, ["cst_id"]), ["cst_id"], "cst_create_date")


def repaired_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product validity with inverted ranges closed the day before the next version."""
    df = read_extract(spark, source_dir, "crm_prd_info")
    r = repair_validity(df, "prd_key", "prd_start_dt", "prd_end_dt", ("prd_id",))
    return r.select("prd_id", "prd_key", F.col("prd_start_dt").cast("date").alias("start_date"),
                    F.col("prd_end_dt").alias("end_date"))


def customer_keys(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Gap-free surrogate keys of the deduplicated customers, in customer id order."""
    customers = silver_customers(read_extract(spark, source_dir, "crm_cust_info"), as_of)
    return surrogate_key(customers.select("cst_id"), [F.col("cst_id").asc_nulls_first()], "customer_key")


def customer_erp_matches(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers with every ERP demographics and location row whose code matches the id."""
    silver = silver_from_source(spark, source_dir, as_of)
    joined = customer_enrichment(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    return joined.select("cst_id", "demo_cid", F.col("bdate").alias("birthdate"),
                         F.col("erp_gen").alias("erp_gender"), "loc_cid", F.col("cntry").alias("country"))


def product_categories(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every product version with the category attributes its category id finds."""
    silver = silver_from_source(spark, source_dir, as_of)
    joined = lookup_join(silver["crm_prd_info"], silver["erp_px_cat_g1v2"], "cat_id", "id")
    return joined.select("prd_id", "cat_id", F.col("cat").alias("category"), F.col("subcat").alias("subcategory"),
                         "maintenance")


def sales_with_keys(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Sales lines with the product and customer surrogate keys they resolve to."""
    silver = silver_from_source(spark, source_dir, as_of)
    customers = dim_customer(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = dim_product(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    resolved = resolve_keys(silver["crm_sales_details"], products.rows, customers.rows, products.count,
                            customers.count)
    return resolved.select(F.col("sls_ord_num").alias("order_number"), "sls_prd_key", "sls_cust_id",
                           "product_key", "customer_key")


CUSTOMER_BUSINESS_NAMES = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cst_marital_status": "marital_status",
    "cst_gndr": "gender",
    "cst_create_date": "create_date",
}


def customers_business_names(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Silver customers with business column names in business order."""
    customers = silver_customers(read_extract(spark, source_dir, "crm_cust_info"), as_of)
    return project_rename(customers, CUSTOMER_BUSINESS_NAMES)


def customers_with_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw CRM customer rows that carry a customer id."""
    return drop_null_keys(read_extract(spark, source_dir, "crm_cust_info"), ["cst_id"])


def current_product_versions(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Product versions still current after validity repair."""
    products = silver_products(read_extract(spark, source_dir, "crm_prd_info"), as_of)
    return current_versions(products, "prd_end_dt").select("prd_id", "prd_key", "prd_start_dt")
