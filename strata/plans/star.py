"""Jobs returning the silver tables, the gold star and its integrity check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import AS_OF_DEFAULT
from strata.plans.layers import silver_from_source, star_from_source
from strata.plans.warehouse import (
    dim_customer,
    dim_product,
    silver_categories,
    silver_customers,
    silver_demographics,
    silver_locations,
    silver_products,
    silver_sales,
)
from strata.sources.extracts import read_extract

AS_OF = AS_OF_DEFAULT


def cleansed_customers(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Silver CRM customers."""
    return silver_customers(read_extract(spark, source_dir, "crm_cust_info"), as_of)


def cleansed_products(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Silver CRM product versions."""
    return silver_products(read_extract(spark, source_dir, "crm_prd_info"), as_of)


def cleansed_sales(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Silver CRM sales lines."""
    return silver_sales(read_extract(spark, source_dir, "crm_sales_details"), as_of)


def cleansed_demographics(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Silver ERP demographics."""
    return silver_demographics(read_extract(spark, source_dir, "erp_cust_az12"), as_of)


def cleansed_locations(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Silver ERP customer countries."""
    return silver_locations(read_extract(spark, source_dir, "erp_loc_a101"), as_of)


def cleansed_categories(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Silver ERP product categories."""
    return silver_categories(read_extract(spark, source_dir, "erp_px_cat_g1v2"), as_of)


def customer_dimension(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Gold customer dimension."""
    silver = silver_from_source(spark, source_dir, as_of)
    return dim_customer(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]).rows


def product_dimension(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Gold product dimension."""
    silver = silver_from_source(spark, source_dir, as_of)
    return dim_product(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]).rows


def sales_fact(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Gold sales fact."""
    return star_from_source(spark, source_dir, as_of).fact_sales


def star_orphans(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Fact rows of the gold star that miss a customer or product, with dimension columns."""
    return star_from_source(spark, source_dir, as_of).orphans()
