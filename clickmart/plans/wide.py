"""One wide table of all page views with everything known about them, for reports without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import CONFIRMATION_PATH
from clickmart.operators.skew import hot_keys, spread_join
from clickmart.schemas import EVENT_TABLES, business_columns
from clickmart.sources.tables import EventStores

COLUMNS = [*dict.fromkeys(c for table in EVENT_TABLES for c in business_columns(table)), "confirmations"]


def flat_events(stores: EventStores) -> DataFrame:
    """One row per page view: its browser, page, device and geography columns, and its session's confirmations.

    Device or geography columns are null when the session has no such row.  All
    that belongs to a session is joined per session first, so the views take
    part in one join only, and those of very large sessions are spread over tasks.
    """
    browser, location, device, geo = (stores.current(t, business_columns(t)) for t in EVENT_TABLES)
    views = browser.join(location, "event_id")
    sessions = views.groupBy("click_id").agg(
        F.count(F.lit(1)).alias("_views"), F.count_if(F.col("page_url_path") == CONFIRMATION_PATH).alias("confirmations")
    )
    known = sessions.drop("_views").join(device, "click_id", "left").join(geo, "click_id", "left")
    return spread_join(views, known, "click_id", hot_keys(sessions, "click_id", "_views"), ["event_id"]).select(*COLUMNS)
