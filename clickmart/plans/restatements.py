"""How each load changed the daily purchase totals that earlier loads had given.

Nothing is recomputed per load.  Every event contributes only its changes: on
the load day that first brought or corrected it, its new values count plus one
and the values they replace minus one.  Totals are products of counts (a view
needs a browser and a location row, a purchase a product view and a
confirmation), so the change of a product on a load day is the sum of products
of changes of which the later one falls on that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.columns import CONFIRMATION_PATH, is_product, utc_day, with_defaults
from clickmart.operators.latest import latest_per_key
from clickmart.sources.tables import EventStores


def changes(stored: DataFrame, table: str, deciding: list[str], values: dict[str, Column]) -> DataFrame:
    """``event_id, load_day, change`` and ``values``: what each load day added to (1) or took from (-1) the current rows.

    ``deciding`` are the columns after ``insert_time`` that choose among rows of
    one load, as far as they are needed (see :mod:`clickmart.operators.latest`).
    """
    rows = with_defaults(stored.select("event_id", "insert_time", *deciding), table)
    dated = rows.withColumn("_key", F.struct("event_id", utc_day("insert_time").alias("load_day")))
    newest = latest_per_key(dated, "_key", ["insert_time", *deciding])
    versions = newest.select("_key.event_id", "_key.load_day", F.struct(*[c.alias(n) for n, c in values.items()]).alias("new"))
    # As many rows as an event has load days.
    versions = versions.withColumn("old", F.lag("new").over(Window.partitionBy("event_id").orderBy("load_day")))
    changed = versions.where(~F.col("new").eqNullSafe(F.col("old")))
    signed = F.array(F.struct(F.lit(1).alias("change"), F.col("new").alias("value")), F.struct(F.lit(-1).alias("change"), F.col("old").alias("value")))
    return (
        changed.select("event_id", "load_day", F.explode(signed).alias("_c"))
        .where("_c.value is not null")
        .select("event_id", "load_day", "_c.change", "_c.value.*")
    )


def purchase_restatements(stores: EventStores) -> DataFrame:
    """One row per load day and day of the product view whose purchase total that load changed.

    ``purchases_before`` is the total by all earlier loads, ``purchases_after``
    the one with this load.
    """
    browser = changes(
        stores.browser, "browser_events", ["event_timestamp", "event_type", "click_id"],
        {"click_id": F.col("click_id"), "day": utc_day("event_timestamp")},
    )
    path = F.col("page_url_path")
    location = changes(
        stores.location, "location_events", ["page_url", "page_url_path"],
        {"product": is_product(path), "confirmation": path == CONFIRMATION_PATH},
    ).where("product or confirmation")
    location = location.withColumnsRenamed({"load_day": "other_day", "change": "other_change"})
    views = browser.join(location, "event_id").select(
        "click_id", "day", "product", F.greatest("load_day", "other_day").alias("load_day"), (F.col("change") * F.col("other_change")).alias("change")
    )
    products = (
        views.where("product").groupBy("click_id", "day", "load_day").agg(F.sum("change").alias("views")).where("views != 0")
    )
    confirmations = (
        views.where("not product").groupBy("click_id", F.col("load_day").alias("other_day")).agg(F.sum("change").alias("confirmations"))
        .where("confirmations != 0")
    )
    # A session has at most one row for each load day and day here, however many views it has.
    purchases = products.join(confirmations, "click_id").groupBy(F.greatest("load_day", "other_day").alias("load_day"), "day")
    totals = purchases.agg(F.sum(F.col("views") * F.col("confirmations")).alias("change")).where("change != 0")
    after = F.sum("change").over(Window.partitionBy("day").orderBy("load_day"))
    return totals.withColumn("purchases_after", after).select(
        "load_day", "day", (F.col("purchases_after") - F.col("change")).alias("purchases_before"), "purchases_after"
    )
