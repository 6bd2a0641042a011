"""Page views, confirmed sessions and purchase attribution.

* A **view** is a current browser row whose ``event_id`` has a current
  location row.  Events missing either side are dropped.
* A session (``click_id``) is **confirmed** when it has at least one view of
  exactly ``/confirmation``.
* Every **product view** (path starting with ``/product``) of a confirmed
  session is a purchase, counted once per confirmation view of its session:
  two confirmations double every purchase, and views after the confirmation
  count too.

Skew: one automated session can hold a large share of all events.  One
aggregate per session (:func:`session_activity`) gives both its confirmations
and its number of product views, hence also the few sessions that are too large
for one task; joins on the session deal the rows of those over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import CONFIRMATION_PATH, hour_bucket, is_product
from clickmart.operators.skew import hot_keys, spread_join
from clickmart.sources.tables import EventStores

VIEW_COLUMNS = [
    "event_id",
    "event_timestamp",
    "dt_hour",
    "click_id",
    "browser_name",
    "page_url_path",
    "utm_source",
    "utm_campaign",
]


def page_views(stores: EventStores) -> DataFrame:
    """One row per view with its page and campaign values (after defaults)."""
    browser = stores.current("browser_events", ["event_id", "event_timestamp", "click_id", "browser_name"])
    location = stores.current("location_events", ["event_id", "page_url_path", "utm_source", "utm_campaign"])
    joined = browser.join(location, "event_id").withColumn("dt_hour", hour_bucket("event_timestamp"))
    return joined.select(*VIEW_COLUMNS)


def session_confirmations(views: DataFrame) -> DataFrame:
    """One row per confirmed session with its number of confirmation views."""
    return (
        views.where(F.col("page_url_path") == CONFIRMATION_PATH)
        .groupBy("click_id")
        .agg(F.count(F.lit(1)).alias("confirmations"))
    )


def session_activity(views: DataFrame) -> DataFrame:
    """One row per confirmed session with product views: ``click_id, confirmations, product_views``."""
    path = F.col("page_url_path")
    return (
        views.where(is_product(path) | (path == CONFIRMATION_PATH))
        .groupBy("click_id")
        .agg(F.count_if(path == CONFIRMATION_PATH).alias("confirmations"), F.count_if(is_product(path)).alias("product_views"))
        .where("confirmations > 0 and product_views > 0")
    )


def hot_sessions(sessions: DataFrame) -> DataFrame:
    """The few sessions of :func:`session_activity` that hold a large share of all purchases."""
    return hot_keys(sessions, "click_id", "product_views")


def purchase_attribution(views: DataFrame) -> DataFrame:
    """One row per product view of a confirmed session, weighted by its confirmations."""
    sessions = session_activity(views)
    products = views.where(is_product("page_url_path"))
    weights = sessions.select("click_id", F.col("confirmations").alias("weight"))
    return spread_join(products, weights, "click_id", hot_sessions(sessions), ["event_id"]).select(
        "event_id",
        "click_id",
        "dt_hour",
        "event_timestamp",
        "page_url_path",
        "browser_name",
        "utm_source",
        "utm_campaign",
        "weight",
    )


PURCHASE_FACT_KEYS = ["click_id", "dt_hour", "page_url_path", "browser_name", "utm_source", "utm_campaign"]


def purchase_facts(views: DataFrame, sessions: DataFrame | None = None) -> DataFrame:
    """Purchases pre-aggregated per session, hour, page, browser and campaign.

    Columns: the keys above, ``weight`` (sum of purchase weights), ``product_views``
    (number of product views behind it) and ``first_view`` (earliest view time).
    Every purchase report is a sum over this relation, so it is the shared input
    of all of them.  ``sessions`` may pass in :func:`session_activity` of ``views``.
    """
    sessions = session_activity(views) if sessions is None else sessions
    per_key = (
        views.where(is_product("page_url_path"))
        .groupBy(*PURCHASE_FACT_KEYS)
        .agg(F.count(F.lit(1)).alias("product_views"), F.min("event_timestamp").alias("first_view"))
    )
    confirmations = sessions.select("click_id", "confirmations")
    return spread_join(per_key, confirmations, "click_id", hot_sessions(sessions), PURCHASE_FACT_KEYS).select(
        *PURCHASE_FACT_KEYS,
        (F.col("product_views") * F.col("confirmations")).alias("weight"),
        "product_views",
        "first_view",
    )
