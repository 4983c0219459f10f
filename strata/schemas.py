"""Declared schemas of the warehouse tables, layer by layer.

Nothing is inferred: every extract is read and every table written with one of
these schemas.  Text columns are limited to 50 characters, checked on write
(see ``strata.sources.tables.conform_schema``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT_LIMIT = 50

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


def _schema(columns: str) -> StructType:
    """A nullable schema from ``"name type, name type"`` with the simple types used here."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# Raw extracts as delivered, one per source file.
BRONZE = {
    "crm_cust_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"),
    "crm_prd_info": _schema(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"),
    "erp_cust_az12": _schema("cid string, bdate date, gen string"),
    "erp_loc_a101": _schema("cid string, cntry string"),
    "erp_px_cat_g1v2": _schema("id string, cat string, subcat string, maintenance string"),
}

# Load order of the extracts; CRM first, then ERP.
TABLE_ORDER = [
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
]

# Source file of each extract, relative to the source root.
SOURCE_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/CUST_AZ12.csv",
    "erp_loc_a101": "source_erp/LOC_A101.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}

# Cleansed tables; each ends with the load stamp of its batch.
SILVER = {
    "crm_cust_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, "
        "dwh_create_date timestamp_ntz"),
    "crm_prd_info": _schema(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp_ntz"),
    "erp_cust_az12": _schema("cid string, bdate date, gen string, dwh_create_date timestamp_ntz"),
    "erp_loc_a101": _schema("cid string, cntry string, dwh_create_date timestamp_ntz"),
    "erp_px_cat_g1v2": _schema(
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"),
}

# Gold star schema: two dimensions and one fact.
GOLD = {
    "dim_customer": _schema(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "birthdate date, create_date date"),
    "dim_product": _schema(
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, cost int, "
        "product_line string, maintenance string, start_date date"),
    "fact_sales": _schema(
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity int, price int"),
}

# Column descriptions published as comments on the gold views: where each value comes from and when it is NULL.
GOLD_COMMENTS = {
    "dim_customer": {
        "customer_key": "Row number in order of customer_id, from 1. Changes when customers are added.",
        "customer_id": "cst_id of the CRM. Repeated if the ERP has several entries for it.",
        "customer_number": "cst_key of the CRM, unchanged.",
        "first_name": "cst_firstname of the CRM without outer spaces.",
        "last_name": "cst_lastname of the CRM without outer spaces.",
        "country": "cntry of the ERP with DE, US and USA spelled out. N/A if blank, NULL without an ERP entry.",
        "marital_status": "From the CRM codes S and M: Single, Married, or N/A for any other code.",
        "gender": "CRM value if it is Female or Male, else the ERP value, else N/A.",
        "birthdate": "bdate of the ERP. NULL if later than the load or without an ERP entry.",
        "create_date": "cst_create_date of the newest CRM row for this cst_id.",
    },
    "dim_product": {
        "product_key": "Row number in order of start_date and product_number, from 1. Changes when products are added.",
        "product_id": "prd_id of the CRM. Only versions without an end date are listed.",
        "product_number": "prd_key of the CRM from its seventh character on. Sales refer to it.",
        "product_name": "prd_nm of the CRM, unchanged.",
        "category_id": "First five characters of prd_key, with _ for -.",
        "category": "cat of the ERP for category_id. NULL if the ERP lacks the id.",
        "subcategory": "subcat of the ERP for category_id. NULL if the ERP lacks the id.",
        "cost": "prd_cost of the CRM in whole currency units, 0 if missing.",
        "product_line": "From the CRM codes M, R, S and T: Mountain, Road, Other Sales, Touring, or N/A.",
        "maintenance": "maintenance of the ERP for category_id, Yes or No. NULL if the ERP lacks the id.",
        "start_date": "prd_start_dt of the CRM without its time of day.",
    },
    "fact_sales": {
        "order_number": "sls_ord_num of the CRM. Shared by all lines of an order.",
        "product_key": "dim_product row with the line's product number, whatever the order date. NULL if there is none.",
        "customer_key": "dim_customer row with the line's customer id. NULL if there is none.",
        "order_date": "sls_order_dt read as yyyymmdd. NULL if it has not eight digits.",
        "shipping_date": "sls_ship_dt read as yyyymmdd. NULL if it has not eight digits.",
        "due_date": "sls_due_dt read as yyyymmdd. NULL if it has not eight digits.",
        "sales_amount": "sls_sales, or quantity times price where it is missing, not positive or different.",
        "quantity": "sls_quantity of the CRM, unchanged.",
        "price": "sls_price without its sign, or sls_sales divided by quantity where it is missing or 0.",
    },
}

# One text line of a sales delivery file, as the landing area records it.
FEED_LINES = _schema("file_name string, delivered_at timestamp_ntz, line_no int, line string")

# One text line of an extract file of a past load.
ARCHIVE_LINES = _schema("load_id bigint, table_name string, line_no int, line string")

# An accepted delivery line, typed like the sales extract.
FEED_ROWS = _schema(
    "file_name string, line_no int, delivered_at timestamp_ntz, sls_ord_num string, "
    "sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, "
    "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
