"""Cleansing rules for the CRM and ERP extracts, one Column expression each.

Text comparison in the source systems ignores case and trailing spaces, while
the stored values keep them.  Two helpers express that without a collation:
``code`` (outer spaces removed, upper case) for code lookups and ``fold``
(trailing spaces removed, upper case) for comparing keys.  Outputs always keep
the original value; only comparisons use the folded form.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code tables of the source systems: stored code -> business label.
MARITAL_STATUS_LABELS = {"S": "Single", "M": "Married"}
CUSTOMER_GENDER_LABELS = {"F": "Female", "M": "Male"}
ERP_GENDER_LABELS = {"F": "Female", "M": "Male"}
PRODUCT_LINE_LABELS = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Country codes the ERP spells as codes -> full country name.
COUNTRY_CODE_NAMES = {"DE": "Germany", "US": "United States", "USA": "United States"}

UNKNOWN = "N/A"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: Column | str) -> Column:
    """Lookup form of a code: outer spaces removed, upper case."""
    return F.upper(F.trim(_col(c)))


def fold(c: Column | str) -> Column:
    """Comparison form of a key: trailing spaces removed, upper case."""
    return F.upper(F.rtrim(_col(c)))


def trim_text(c: Column | str) -> Column:
    """Remove leading and trailing space characters; tabs and inner spaces stay."""
    return F.trim(_col(c))


def decode_closed(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map a code to its label; anything unlisted, NULL included, gives ``default``."""
    key = code(c)
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def decode_open(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map known codes to labels, blanks to ``default``; other values pass through trimmed."""
    c = _col(c)
    key = code(c)
    trimmed = F.trim(c)
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    blank = c.isNull() | (trimmed == F.lit(""))
    expr = F.when(blank, F.lit(default)) if expr is None else expr.when(blank, F.lit(default))
    return expr.otherwise(trimmed)


def normalize_country(c: Column | str, names: Mapping[str, str] = COUNTRY_CODE_NAMES,
                      default: str = UNKNOWN) -> Column:
    """Blank or NULL gives ``default``; known codes give full names; others stay as stored."""
    c = _col(c)
    key = code(c)
    expr = F.when(c.isNull() | (F.trim(c) == F.lit("")), F.lit(default))
    for k, v in names.items():
        expr = expr.when(key == F.lit(k), F.lit(v))
    return expr.otherwise(c)


def key_prefix(c: Column | str, width: int = 5) -> Column:
    """Category id: the first ``width`` characters, trimmed, with '-' turned into '_'."""
    return F.translate(F.trim(F.substring(_col(c), 1, width)), "-", "_")


def key_remainder(c: Column | str, start: int = 7) -> Column:
    """Product number: characters ``start`` onward, trimmed; empty for short keys."""
    return F.trim(F.substr(_col(c), F.lit(start)))


def key_suffix(c: Column | str, width: int = 5) -> Column:
    """The last ``width`` characters of an ERP customer code, untrimmed text."""
    return F.right(_col(c), F.lit(width))


def suffix_as_id(c: Column | str) -> Column:
    """Read a code suffix as a decimal id; NULL when it is not all digits."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def text_key_as_id(c: Column | str, on_error: str = "raise") -> Column:
    """Numeric value of a text key for joining with an integer id.

    Outer spaces are ignored and a blank key counts as 0, as the source
    database converts text to integers.  Text that is not a number raises, or
    gives NULL (no match) with ``on_error="null"``.
    """
    t = F.trim(_col(c))
    value = t.try_cast("bigint") if on_error == "null" else t.cast("bigint")
    return F.when(t == F.lit(""), F.lit(0).cast("bigint")).otherwise(value)


def fill_missing(c: Column | str, value=0) -> Column:
    """Replace NULL with ``value``; every other value stays."""
    return F.coalesce(_col(c), F.lit(value))


def to_day(c: Column | str) -> Column:
    """Calendar date of a timestamp without time zone (no shift)."""
    return _col(c).cast("date")


def parse_int_date(c: Column | str, on_error: str = "raise") -> Column:
    """Read a yyyymmdd integer as a date.

    Zero, NULL, or a value whose decimal text (minus sign included) is not
    eight characters long gives NULL.  An eight-character value that is not a
    calendar date raises, or gives NULL with ``on_error="null"``.
    """
    c = _col(c)
    valid_shape = (c != F.lit(0)) & (F.length(c.cast("string")) == F.lit(8))
    if on_error == "null":
        parsed = F.try_to_date(c.cast("string"), "yyyyMMdd")
    else:
        year = _truncating_div(c, F.lit(10000))
        month = _truncating_div(c, F.lit(100)) % 100
        parsed = F.make_date(year.cast("int"), month.cast("int"), (c % 100).cast("int"))
    return F.when(valid_shape, parsed)


def null_if_future(c: Column | str, as_of: str) -> Column:
    """NULL for a date later than the load time ``as_of``; earlier dates stay."""
    c = _col(c)
    return F.when(c.cast("timestamp_ntz") <= F.lit(as_of).cast("timestamp_ntz"), c)


def repair_amount(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Recompute a line amount as quantity x |price| when missing, not positive or inconsistent."""
    sales, qty, price = _col(sales), _col(qty), _col(price)
    product = qty * F.abs(price)
    return F.when(sales.isNull() | (sales <= 0) | (sales != product), product).otherwise(sales)


def repair_price(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Derive a missing or zero price from the raw amount; make a negative price positive."""
    sales, qty, price = _col(sales), _col(qty), _col(price)
    derived = _truncating_div(sales, F.nullif(qty, F.lit(0)))
    return (F.when(price.isNull() | (price == 0), derived)
            .when(price < 0, F.abs(price))
            .otherwise(price)).cast("int")


def _truncating_div(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero (NULL when either side is NULL)."""
    return F.call_function("div", a, b)


def prefer_source(primary: Column | str, fallback: Column | str, sentinel: str = UNKNOWN) -> Column:
    """Survivorship: ``primary`` unless it is the unknown label, then ``fallback``, then the label."""
    primary, fallback = _col(primary), _col(fallback)
    return F.when(fold(primary) != F.lit(sentinel.upper()), primary).otherwise(
        F.coalesce(fallback, F.lit(sentinel)))
