"""Column expressions: the cleansing rules applied row by row inside projections.

Every function takes and returns a Spark ``Column`` built from built-in
functions, so the rules stay inside whole-stage code generation.
"""

from strata.functions.cleanse import (
    CUSTOMER_GENDER_LABELS,
    ERP_GENDER_LABELS,
    MARITAL_STATUS_LABELS,
    PRODUCT_LINE_LABELS,
    code,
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
    suffix_as_id,
    text_key_as_id,
    to_day,
    trim_text,
)

__all__ = [
    "CUSTOMER_GENDER_LABELS",
    "ERP_GENDER_LABELS",
    "MARITAL_STATUS_LABELS",
    "PRODUCT_LINE_LABELS",
    "code",
    "decode_closed",
    "decode_open",
    "fill_missing",
    "fold",
    "key_prefix",
    "key_remainder",
    "key_suffix",
    "normalize_country",
    "null_if_future",
    "parse_int_date",
    "prefer_source",
    "repair_amount",
    "repair_price",
    "suffix_as_id",
    "text_key_as_id",
    "to_day",
    "trim_text",
]
