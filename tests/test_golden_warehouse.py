"""A small hand-made warehouse whose expected silver and gold values were derived by hand.

All rows are invented to reach each branch of the cleansing rules.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans.warehouse import (
    build_star,
    silver_categories,
    silver_customers,
    silver_demographics,
    silver_locations,
    silver_products,
    silver_sales,
)
from strata.schemas import BRONZE

D = dt.date
T = dt.datetime
AS_OF = "2025-01-01 00:00:00"

CUSTOMERS = [
    (11000, "C11000", " Ana ", "Diaz ", " s", "f", D(2024, 1, 5)),
    (11001, "C11001", "Bo", "Old", "S", "M", D(2024, 1, 1)),
    (11001, "C11001", "Bo", "New", "M", None, D(2024, 3, 1)),
    (11001, "C11001", "Bo", "Undated", "S", "F", None),
    (11002, "C11002", "Cy", None, "X", "Male", None),
    (None, "C0", "No", "Key", "S", "F", D(2024, 1, 1)),
    (42, "C42", "Di", "Low", "m", " ", D(2024, 2, 2)),
]
PRODUCTS = [
    (1, "BI-RO-R100", "Repaired", 100, "r ", T(2020, 1, 1), T(2019, 6, 30)),
    (2, "BI-RO-R100", "Reopened", None, "R", T(2020, 3, 1, 8, 30), T(2020, 3, 1, 7, 0)),
    (3, "AC-HE-H1", "Open one", 10, "S", T(2019, 1, 1), None),
    (4, "AC-HE-H1", "Open two", 12, "S", T(2021, 1, 1), None),
    (5, "BI-MO-M7", "Retired", -5, "M", T(2018, 1, 1), T(2018, 12, 31)),
    (6, "ZZ-ZZ-T9", "Undated", 7, "T", None, None),
    (7, "AB", "Short key", 1, None, T(2022, 1, 1), None),
    (8, "BI-MO-R100", "Other category", 3, "M", T(2020, 2, 1), T(2020, 2, 10)),
]


def _sale(num, key, cust, date, sales, qty, price):
    return (num, key, cust, date, date, date, sales, qty, price)


SALES = [
    _sale("SO1", "R100", 11000, 20240229, 20, 2, 10),
    _sale("SO2", "r100 ", 11000, 0, None, 2, 10),
    _sale("SO3", "R100", 11001, 5489, -20, 2, 10),
    _sale("SO4", "R100", 11001, None, 99, 2, -10),
    _sale("SO5", "R100", 42, 202401011, 25, 2, None),
    _sale("SO6", "R100", 42, 20240101, 30, 3, 0),
    _sale("SO7", "R100", 11002, 20240101, -7, 2, None),
    _sale("SO8", "R100", 11002, 20240101, 30, 0, None),
    _sale("SO9", "H1", 11000, 20240101, 10, None, 5),
    _sale("SO10", "M7", 11000, 20240101, 0, 1, 5),
    _sale("SO11", "T9", 99999, 20240101, 5, -1, 5),
]
DEMOGRAPHICS = [
    ("XC00011000", D(1971, 10, 6), "M"),
    ("C00011001", D(2025, 1, 2), " f "),
    ("C00000042", D(2025, 1, 1), " Other "),
    ("C00019998", None, "  "),
    ("777", D(1901, 1, 1), None),
]
LOCATIONS = [
    ("C-00011000", " de"),
    ("C-00011001", "US"),
    ("C-00000042", " France"),
    ("C-00019996", "USA "),
    ("C-00019997", "  "),
    ("C-00019998", None),
]
CATEGORIES = [
    ("BI_RO", "Bikes", "Road", "Yes"),
    ("BI_MO", "Bikes", "Mountain", "Yes"),
    ("ac_he", "Accessories", "Helmets", "No"),
]


@pytest.fixture(scope="module")
def silver(spark):
    raw = {
        "crm_cust_info": CUSTOMERS, "crm_prd_info": PRODUCTS, "crm_sales_details": SALES,
        "erp_cust_az12": DEMOGRAPHICS, "erp_loc_a101": LOCATIONS, "erp_px_cat_g1v2": CATEGORIES,
    }
    frames = {k: spark.createDataFrame(v, BRONZE[k]) for k, v in raw.items()}
    return {
        "crm_cust_info": silver_customers(frames["crm_cust_info"], AS_OF),
        "crm_prd_info": silver_products(frames["crm_prd_info"], AS_OF),
        "crm_sales_details": silver_sales(frames["crm_sales_details"], AS_OF),
        "erp_cust_az12": silver_demographics(frames["erp_cust_az12"], AS_OF),
        "erp_loc_a101": silver_locations(frames["erp_loc_a101"], AS_OF),
        "erp_px_cat_g1v2": silver_categories(frames["erp_px_cat_g1v2"], AS_OF),
    }


def test_silver_customers(silver):
    got = {r.cst_id: (r.cst_firstname, r.cst_lastname, r.cst_marital_status, r.cst_gndr)
           for r in silver["crm_cust_info"].collect()}
    assert got == {
        11000: ("Ana", "Diaz", "Single", "Female"),
        11001: ("Bo", "New", "Married", "N/A"),
        11002: ("Cy", None, "N/A", "N/A"),
        42: ("Di", "Low", "Married", "N/A"),
    }


def test_silver_customers_stamp(silver):
    stamps = {r[0] for r in silver["crm_cust_info"].select("dwh_create_date").collect()}
    assert stamps == {T(2025, 1, 1)}


def test_silver_products(silver):
    got = {r.prd_id: (r.cat_id, r.prd_key, r.prd_cost, r.prd_line, r.prd_start_dt, r.prd_end_dt)
           for r in silver["crm_prd_info"].collect()}
    assert got == {
        1: ("BI_RO", "R100", 100, "Road", D(2020, 1, 1), D(2020, 2, 29)),
        2: ("BI_RO", "R100", 0, "Road", D(2020, 3, 1), None),
        3: ("AC_HE", "H1", 10, "Other Sales", D(2019, 1, 1), None),
        4: ("AC_HE", "H1", 12, "Other Sales", D(2021, 1, 1), None),
        5: ("BI_MO", "M7", -5, "Mountain", D(2018, 1, 1), D(2018, 12, 31)),
        6: ("ZZ_ZZ", "T9", 7, "Touring", None, None),
        7: ("AB", "", 1, "N/A", D(2022, 1, 1), None),
        8: ("BI_MO", "R100", 3, "Mountain", D(2020, 2, 1), D(2020, 2, 10)),
    }


def test_silver_sales(silver):
    got = {r.sls_ord_num: (r.sls_order_dt, r.sls_sales, r.sls_price) for r in silver["crm_sales_details"].collect()}
    assert got == {
        "SO1": (D(2024, 2, 29), 20, 10),
        "SO2": (None, 20, 10),
        "SO3": (None, 20, 10),
        "SO4": (None, 20, 10),
        "SO5": (None, 25, 12),
        "SO6": (D(2024, 1, 1), 0, 10),
        "SO7": (D(2024, 1, 1), None, -3),
        "SO8": (D(2024, 1, 1), 30, None),
        "SO9": (D(2024, 1, 1), 10, 5),
        "SO10": (D(2024, 1, 1), 5, 5),
        "SO11": (D(2024, 1, 1), -5, 5),
    }


def test_silver_demographics(silver):
    got = sorted((r.cid, r.bdate, r.gen) for r in silver["erp_cust_az12"].collect())
    assert got == sorted([
        ("11000", D(1971, 10, 6), "Male"),
        ("11001", None, "Female"),
        ("00042", D(2025, 1, 1), "Other"),
        ("19998", None, "N/A"),
        ("777", D(1901, 1, 1), "N/A"),
    ])


def test_silver_locations(silver):
    got = sorted((r.cid, r.cntry) for r in silver["erp_loc_a101"].collect())
    assert got == sorted([
        ("11000", "Germany"), ("11001", "United States"), ("00042", " France"),
        ("19996", "United States"), ("19997", "N/A"), ("19998", "N/A"),
    ])


@pytest.fixture(scope="module")
def star(silver):
    return build_star(silver)


def test_dim_customer(star):
    got = sorted((r.customer_key, r.customer_id, r.country, r.gender, r.birthdate)
                 for r in star.dim_customer.rows.collect())
    assert got == [
        (1, 42, " France", "Other", D(2025, 1, 1)),
        (2, 11000, "Germany", "Female", D(1971, 10, 6)),
        (3, 11001, "United States", "Female", None),
        (4, 11002, None, "N/A", None),
    ]
    assert star.dim_customer.count == 4


def test_dim_product(star):
    got = sorted((r.product_key, r.product_id, r.product_number, r.category)
                 for r in star.dim_product.rows.collect())
    assert got == [
        (1, 6, "T9", None),
        (2, 3, "H1", "Accessories"),
        (3, 2, "R100", "Bikes"),
        (4, 4, "H1", "Accessories"),
        (5, 7, "", None),
    ]


def test_fact_and_orphans(star):
    fact = star.fact_sales
    got = sorted((r.order_number, r.product_key, r.customer_key) for r in fact.collect())
    want = sorted([
        ("SO1", 3, 2), ("SO2", 3, 2), ("SO3", 3, 3), ("SO4", 3, 3), ("SO5", 3, 1), ("SO6", 3, 1),
        ("SO7", 3, 4), ("SO8", 3, 4), ("SO9", 2, 2), ("SO9", 4, 2), ("SO10", None, 2), ("SO11", 1, None),
    ])
    assert got == want
    orphans = star.orphans()
    assert sorted(r.order_number for r in orphans.collect()) == ["SO10", "SO11"]
    assert len(orphans.columns) == 30
    so11 = orphans.where(F.col("order_number") == "SO11").first()
    assert so11.dim_product_key == 1 and so11.dim_customer_key is None
