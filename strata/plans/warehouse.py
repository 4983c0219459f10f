"""The warehouse layers as DataFrame transformations: bronze -> silver -> gold.

Silver functions take one raw table and return its cleansed form with the
load stamp.  Gold functions take silver tables and return the star schema:
``dim_customer``, ``dim_product`` and ``fact_sales``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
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
    fold,
    key_prefix,
    key_remainder,
    key_suffix,
    normalize_country,
    null_if_future,
    parse_int_date,
    prefer_source,
    repair_amount,
    repair_price,
    to_day,
    trim_text,
)
from strata.operators.joins import (
    DEFAULT_BROADCAST_ROWS,
    enrich_lookup,
    enrich_on_numeric_key,
    find_orphans,
    resolve_keys,
)
from strata.operators.rows import current_versions, drop_null_keys, stamp_load_time
from strata.operators.windows import dedupe_latest, repair_validity, surrogate_key

# ---------------------------------------------------------------- silver


def silver_customers(df: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """CRM customers: drop rows without id, keep the newest version, trim names, decode codes."""
    latest = dedupe_latest(drop_null_keys(df, ["cst_id"]), ["cst_id"], "cst_create_date")
    cleansed = latest.select(
        "cst_id",
        "cst_key",
        trim_text("cst_firstname").alias("cst_firstname"),
        trim_text("cst_lastname").alias("cst_lastname"),
        decode_closed("cst_marital_status", MARITAL_STATUS_LABELS).alias("cst_marital_status"),
        decode_closed("cst_gndr", CUSTOMER_GENDER_LABELS).alias("cst_gndr"),
        "cst_create_date",
    )
    return stamp_load_time(cleansed, as_of)


def silver_products(df: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """CRM product versions: split the key, fill cost, decode the line, repair validity.

    Validity is repaired first, on the stored key, so that versions are grouped
    by the whole key rather than by the product number alone.
    """
    repaired = repair_validity(df, "prd_key", "prd_start_dt", "prd_end_dt", ("prd_id",))
    cleansed = repaired.select(
        "prd_id",
        key_prefix("prd_key").alias("cat_id"),
        key_remainder("prd_key").alias("prd_key"),
        "prd_nm",
        fill_missing("prd_cost", 0).cast("int").alias("prd_cost"),
        decode_closed("prd_line", PRODUCT_LINE_LABELS).alias("prd_line"),
        to_day("prd_start_dt").alias("prd_start_dt"),
        F.col("prd_end_dt").cast("date").alias("prd_end_dt"),
    )
    return stamp_load_time(cleansed, as_of)


def cleansed_sales_columns() -> list:
    """The nine silver sales columns as expressions over the raw sales columns.

    Amount and price are both computed from the stored values, in one
    projection, so a repaired amount never feeds the price rule.
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return [
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id"),
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repair_amount(s, q, p).alias("sls_sales"),
        F.col("sls_quantity"),
        repair_price(s, q, p).alias("sls_price"),
    ]


def silver_sales(df: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """CRM sales lines: parse the three dates and repair amount and price from raw values.

    One projection, no shuffle; every line is kept.
    """
    return stamp_load_time(df.select(*cleansed_sales_columns()), as_of)


def silver_demographics(df: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """ERP demographics: shorten the code to its id part, clear future births, normalise gender."""
    cleansed = df.select(
        key_suffix("cid").alias("cid"),
        null_if_future("bdate", as_of).alias("bdate"),
        decode_open("gen", ERP_GENDER_LABELS).alias("gen"),
    )
    return stamp_load_time(cleansed, as_of)


def silver_locations(df: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """ERP locations: shorten the code to its id part and standardise the country."""
    cleansed = df.select(key_suffix("cid").alias("cid"), normalize_country("cntry").alias("cntry"))
    return stamp_load_time(cleansed, as_of)


def silver_categories(df: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """ERP categories: copied unchanged, with the load stamp."""
    return stamp_load_time(df.select("id", "cat", "subcat", "maintenance"), as_of)


SILVER_BUILDERS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}

# ---------------------------------------------------------------- gold


@dataclass
class Dimension:
    """A keyed dimension; ``count`` is its row count when already known."""

    rows: DataFrame
    count: int | None = None

    def counted(self) -> Dimension:
        """The dimension with its exact row count, which lets joins decide whether to broadcast it.

        Numbering has stored the rows already, so this neither recomputes nor copies them.
        """
        return Dimension(self.rows, self.rows.count())


def customer_enrichment(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                        on_error: str = "raise") -> DataFrame:
    """Customers with every matching ERP demographics and location row (or NULLs)."""
    demo = demographics.select(F.col("cid").alias("demo_cid"), "bdate", F.col("gen").alias("erp_gen"))
    loc = locations.select(F.col("cid").alias("loc_cid"), "cntry")
    with_demo = enrich_on_numeric_key(customers, demo, "cst_id", "demo_cid", on_error)
    return enrich_on_numeric_key(with_demo, loc, "cst_id", "loc_cid", on_error)


def dim_customer(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                 on_error: str = "raise") -> Dimension:
    """Customer dimension: CRM customers with ERP country, birth date and best-known gender.

    Keys run 1..N in customer id order; the rows of one customer (several ERP
    matches) take consecutive keys, ordered by their remaining columns.
    """
    enriched = customer_enrichment(customers, demographics, locations, on_error)
    rows = enriched.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "erp_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    order = [F.col(c).asc_nulls_first() for c in
             ("customer_id", "country", "birthdate", "gender", "customer_number", "first_name", "last_name",
              "marital_status", "create_date")]
    keyed = surrogate_key(rows, order, "customer_key")
    return Dimension(keyed.select("customer_key", *rows.columns))


def dim_product(products: DataFrame, categories: DataFrame,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> Dimension:
    """Product dimension: current versions with category attributes.

    Keys run 1..N by start date (NULL first), then product number compared
    ignoring case and trailing spaces, then version id.
    """
    current = current_versions(products, "prd_end_dt")
    cats = categories.select("id", "cat", "subcat", "maintenance")
    enriched = enrich_lookup(current, cats, "cat_id", "id", max_broadcast_rows)
    rows = enriched.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("maintenance"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = [F.col("start_date").asc_nulls_first(), fold("product_number").asc_nulls_first(),
             F.col("product_id").asc_nulls_first()] + \
            [F.col(c).asc_nulls_first() for c in ("category", "subcategory", "maintenance")]
    keyed = surrogate_key(rows, order, "product_key")
    return Dimension(keyed.select("product_key", *rows.columns))


# Silver sales column -> gold fact column, in fact order.
FACT_COLUMNS = {
    "sls_ord_num": "order_number",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}


def fact_sales(sales: DataFrame, products: Dimension, customers: Dimension,
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
               product_columns: tuple[str, ...] = (), customer_columns: tuple[str, ...] = (),
               sales_columns: tuple[str, ...] = ()) -> DataFrame:
    """Sales fact: every silver sales line with surrogate keys, three dates and three measures.

    ``product_columns`` and ``customer_columns`` name dimension columns to
    carry beside the nine fact columns, taken from the dimension row each
    key names (NULL when the key is NULL).
    """
    resolved = resolve_keys(sales, products.rows, customers.rows, products.count, customers.count,
                            max_broadcast_rows, product_columns, customer_columns)
    fact = [F.col(src).alias(dst) for src, dst in FACT_COLUMNS.items()]
    return resolved.select(*fact, *product_columns, *customer_columns, *sales_columns)


@dataclass
class Star:
    """The gold star schema built from silver tables."""

    dim_customer: Dimension
    dim_product: Dimension
    sales: DataFrame
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS

    @property
    def fact_sales(self) -> DataFrame:
        return fact_sales(self.sales, self.dim_product, self.dim_customer, self.max_broadcast_rows)

    def fact_with(self, product_columns: tuple[str, ...] = (), customer_columns: tuple[str, ...] = (),
                  sales_columns: tuple[str, ...] = ()) -> DataFrame:
        """Fact rows with columns of the dimension rows their keys name, joined once.

        ``sales_columns`` names further columns of the sales rows to carry.
        """
        return fact_sales(self.sales, self.dim_product, self.dim_customer, self.max_broadcast_rows,
                          tuple(product_columns), tuple(customer_columns), tuple(sales_columns))

    def orphans(self) -> DataFrame:
        """Fact rows without a customer or a product, with all columns of the dimension rows they do reach."""
        customer, product = (tuple(d.rows.columns[1:]) for d in (self.dim_customer, self.dim_product))
        return find_orphans(self.fact_with(product, customer), list(FACT_COLUMNS.values()), customer, product)


def build_star(silver: dict[str, DataFrame], max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> Star:
    """Build both dimensions from the six silver tables; the fact is derived on demand."""
    customers = dim_customer(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = dim_product(silver["crm_prd_info"], silver["erp_px_cat_g1v2"], max_broadcast_rows)
    return Star(customers.counted(), products.counted(), silver["crm_sales_details"], max_broadcast_rows)
