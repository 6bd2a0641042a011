"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.schemas import COLUMNS, EPOCH, ZERO_UUID

# Canonical uuid text, any letter case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Page paths of the funnel steps.
HOME_PATH = "/home"
CART_PATH = "/cart"
PAYMENT_PATH = "/payment"
CONFIRMATION_PATH = "/confirmation"
PRODUCT_PREFIX = "/product"
PRODUCT_LABEL_TOKEN = "/product_"


def default_for(kind: str) -> Column:
    if kind == "uuid":
        return F.lit(ZERO_UUID)
    if kind == "text":
        return F.lit("")
    if kind == "bool":
        return F.lit(False)
    if kind == "time":
        return F.lit(EPOCH).cast("timestamp")
    raise ValueError(kind)


def with_defaults(df: DataFrame, table: str) -> DataFrame:
    """Replace nulls in the business columns by their type defaults.

    Other columns (such as ``insert_time``) are passed through unchanged.
    """
    kinds = dict(COLUMNS[table])
    return df.select(
        *[
            F.coalesce(F.col(c), default_for(kinds[c])).alias(c) if c in kinds else F.col(c)
            for c in df.columns
        ]
    )


def hour_bucket(ts: Column | str) -> Column:
    """Floor a timestamp to its UTC hour, independent of the session time zone."""
    secs = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_seconds(F.floor(secs / 3600) * 3600)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    secs = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(secs / 86400).cast("int"))


def utc_monday(ts: Column | str) -> Column:
    """Monday of a timestamp's UTC week, as a date."""
    # 1970-01-01 was a Thursday.
    day = F.unix_date(utc_day(ts))
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def is_product(path: Column | str) -> Column:
    """Product pages: the path starts with '/product' (case-sensitive, '/products' included)."""
    p = F.col(path) if isinstance(path, str) else path
    return p.startswith(PRODUCT_PREFIX)


def product_label(path: Column | str) -> Column:
    """Product label of a page: every occurrence of '/product_' removed."""
    p = F.col(path) if isinstance(path, str) else path
    return F.replace(p, F.lit(PRODUCT_LABEL_TOKEN), F.lit(""))


def page_stage(path: Column | str) -> Column:
    """Funnel step of a page path, or null for pages outside the funnel."""
    p = F.col(path) if isinstance(path, str) else path
    return (
        F.when(p.startswith(PRODUCT_PREFIX), "product")
        .when(p == HOME_PATH, "home")
        .when(p == CART_PATH, "cart")
        .when(p == PAYMENT_PATH, "payment")
        .when(p == CONFIRMATION_PATH, "confirmation")
    )


def funnel_counts(path: Column | str) -> list[Column]:
    """The five step counts of the funnel as aggregate expressions."""
    p = F.col(path) if isinstance(path, str) else path
    return [
        F.count_if(p.startswith(PRODUCT_PREFIX)).alias("product_page"),
        F.count_if(p == HOME_PATH).alias("home_page"),
        F.count_if(p == CART_PATH).alias("cart_page"),
        F.count_if(p == PAYMENT_PATH).alias("payment_page"),
        F.count_if(p == CONFIRMATION_PATH).alias("confirm_page"),
    ]


def round_half_even(value: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals: scale as a double, round to a whole number with halves to even, scale back.

    1/16 gives 0.062 and 1/80 gives 0.012 at three decimals.
    """
    scale = F.lit(float(10**digits))
    return F.rint((F.col(value) if isinstance(value, str) else value) * scale) / scale


def trimmed(text: Column | str) -> Column:
    """``text`` without Unicode white space at either end."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def ascii_lower(text: Column | str) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
