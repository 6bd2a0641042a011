"""Further reports over page views and purchases.

They reuse the shared relations of :class:`clickmart.plans.marts.MartInputs`
and, like the marts, reduce rows per session before any join on ``click_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import (
    CART_PATH,
    CONFIRMATION_PATH,
    PAYMENT_PATH,
    ascii_lower,
    funnel_counts,
    is_product,
    page_stage,
    product_label,
    round_half_even,
    trimmed,
    utc_day,
)
from clickmart.operators.attribution import session_confirmations
from clickmart.operators.topk import top_k_per_group
from clickmart.plans.marts import MartInputs, events_per_hour_browser_device, top10_pages


def page_stage_events(m: MartInputs) -> DataFrame:
    """Every view labelled with its funnel step (null outside the funnel)."""
    return m.views.select("event_id", "page_url_path", page_stage("page_url_path").alias("stage"))


def product_labels(m: MartInputs) -> DataFrame:
    """Every product page path seen in views, its report label and its view count."""
    return (
        m.views.where(is_product("page_url_path"))
        .groupBy("page_url_path")
        .agg(F.count(F.lit(1)).alias("views"))
        .select("page_url_path", product_label("page_url_path").alias("product"), "views")
    )


def funnel_by_page(m: MartInputs) -> DataFrame:
    """Hourly funnel step counts with the page path as a further key."""
    return m.views.groupBy("dt_hour", "page_url_path").agg(*funnel_counts("page_url_path"))


def lead_ratio(m: MartInputs) -> DataFrame:
    """Hourly browser/device funnel plus confirmations per product view (2 decimals)."""
    funnel = events_per_hour_browser_device(m)
    ratio = F.when(F.col("product_page") > 0, F.col("confirm_page") / F.col("product_page"))
    return funnel.withColumn("lead_ratio", round_half_even(ratio, 2))


def daily_funnel(m: MartInputs) -> DataFrame:
    """Per UTC day: step counts, sessions and sessions with a confirmation that day."""
    per_session = m.views.groupBy(utc_day("event_timestamp").alias("day"), "click_id").agg(
        *funnel_counts("page_url_path")
    )
    steps = ["product_page", "home_page", "cart_page", "payment_page", "confirm_page"]
    return per_session.groupBy("day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in steps],
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("confirm_page") > 0).alias("confirmed_sessions"),
    )


def purchases_per_visitor(m: MartInputs) -> DataFrame:
    """Per buying visitor: purchases (weights), distinct product pages and sessions."""
    per_session_page = m.facts.groupBy("click_id", "page_url_path").agg(F.sum("weight").alias("weight"))
    with_visitor = per_session_page.join(m.device.select("click_id", "user_custom_id"), "click_id")
    return with_visitor.groupBy("user_custom_id").agg(
        F.sum("weight").cast("bigint").alias("purchase_cnt"),
        F.count_distinct("page_url_path").alias("products"),
        F.count_distinct("click_id").alias("sessions"),
    )


def top_products_per_day(m: MartInputs, k: int = 10) -> DataFrame:
    """The ``k`` product pages with most purchases on each UTC day of the view."""
    per_session = m.facts.groupBy("click_id", utc_day("dt_hour").alias("day"), "page_url_path").agg(
        F.sum("weight").alias("weight")
    )
    daily = (
        per_session.join(m.device.select("click_id"), "click_id", "left_semi")
        .groupBy("day", "page_url_path")
        .agg(F.sum("weight").cast("bigint").alias("purchase_cnt"))
    )
    ranked = top_k_per_group(daily, ["day"], "purchase_cnt", ["page_url_path"], k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "page_url_path", "purchase_cnt")


def hourly_active_visitors(m: MartInputs) -> DataFrame:
    """Per hour: views, distinct sessions and distinct visitors of sessions with a device row."""
    per_session = m.views.groupBy("dt_hour", "click_id").agg(F.count(F.lit(1)).alias("views"))
    with_visitor = per_session.join(m.device.select("click_id", "user_custom_id"), "click_id", "left")
    return with_visitor.groupBy("dt_hour").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_custom_id").alias("visitors"),
    )


def session_summary(m: MartInputs) -> DataFrame:
    """One row per session: time span, page counts, visitor, device type and region."""
    per_session = m.views.groupBy("click_id").agg(
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        F.count(F.lit(1)).alias("views"),
        F.count_if(is_product("page_url_path")).alias("product_views"),
        F.count_if(F.col("page_url_path") == CONFIRMATION_PATH).alias("confirmations"),
    )
    return (
        per_session.join(m.device.select("click_id", "user_custom_id", "device_type"), "click_id", "left")
        .join(m.geo, "click_id", "left")
        .select(
            "click_id",
            "first_event",
            "last_event",
            "views",
            "product_views",
            "confirmations",
            "user_custom_id",
            "device_type",
            "geo_region_name",
        )
    )


def source_campaign_conversion(m: MartInputs) -> DataFrame:
    """Sessions touched by each source and campaign and the share that confirmed."""
    touched = m.views.select("utm_source", "utm_campaign", "click_id").distinct()
    confirmed = session_confirmations(m.views).select("click_id", F.lit(1).alias("_confirmed"))
    return (
        touched.join(confirmed, "click_id", "left")
        .groupBy("utm_source", "utm_campaign")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count("_confirmed").alias("confirmed_sessions"),
        )
        .withColumn("conversion", F.col("confirmed_sessions") / F.col("sessions"))
    )


def unique_purchases(m: MartInputs) -> DataFrame:
    """One purchase per visitor and product page, with the earliest view behind it."""
    per_session = m.facts.groupBy("click_id", "page_url_path").agg(F.min("first_view").alias("first_view"))
    return (
        per_session.join(m.device.select("click_id", "user_custom_id"), "click_id")
        .groupBy("user_custom_id", "page_url_path")
        .agg(F.min("first_view").alias("first_view"))
    )


def orphan_events(m: MartInputs) -> DataFrame:
    """Rows the reports drop because a partner record is missing, per check."""
    browser = m.stores.current("browser_events", ["event_id"])
    location = m.stores.current("location_events", ["event_id"])
    per_session = m.views.groupBy("click_id").agg(F.count(F.lit(1)).alias("views"))
    device_keys = m.device.select("click_id")
    geo_keys = m.geo.select("click_id")

    def count_rows(df: DataFrame, name: str, measure: str | None = None) -> DataFrame:
        total = F.sum(measure) if measure else F.count(F.lit(1))
        return df.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("check"), "rows"
        )

    return (
        count_rows(browser.join(location, "event_id", "left_anti"), "browser_without_location")
        .unionByName(count_rows(location.join(browser, "event_id", "left_anti"), "location_without_browser"))
        .unionByName(count_rows(per_session.join(device_keys, "click_id", "left_anti"), "view_without_device", "views"))
        .unionByName(count_rows(per_session.join(geo_keys, "click_id", "left_anti"), "view_without_geo", "views"))
    )


# Browser families named in the per-browser dashboards; other browsers are grouped.
BROWSER_FAMILIES = ["Chrome", "Firefox", "InternetExplorer", "Safari"]
OTHER = "other"
PHONE_DEVICE_TYPE = "Mobile"


def browser_family(name: F.Column | str) -> F.Column:
    """The browser family of a raw browser name, whatever the case of A-Z and the white space around it, else 'other'."""
    folded = ascii_lower(trimmed(name))
    out = F.lit(OTHER)
    for family in reversed(BROWSER_FAMILIES):
        out = F.when(folded == family.lower(), F.lit(family)).otherwise(out)
    return out


def funnel_by_browser_family(m: MartInputs) -> DataFrame:
    """Hourly funnel by browser family and platform (phone or other device).

    The per-browser report groups raw browser names and device types, so a
    trailing space or another letter case splits a browser in two.  This view
    folds names into the four named families (others together) and device
    types into phones ('Mobile') and other devices, counting only views of
    sessions with a device row.
    """
    per_session = m.views.groupBy("click_id", "dt_hour", browser_family("browser_name").alias("browser_family")).agg(
        *funnel_counts("page_url_path")
    )
    steps = ["product_page", "home_page", "cart_page", "payment_page", "confirm_page"]
    return (
        per_session.join(_platforms(m), "click_id")
        .groupBy("dt_hour", "browser_family", "platform")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in steps])
    )


def _platforms(m: MartInputs) -> DataFrame:
    """Each session's platform: phone or other device."""
    platform = F.when(ascii_lower(trimmed("device_type")) == PHONE_DEVICE_TYPE.lower(), "phone").otherwise(OTHER)
    return m.device.select("click_id", platform.alias("platform"))


def purchases_by_browser_family(m: MartInputs) -> DataFrame:
    """Purchases per hour and product page by browser family and platform."""
    return (
        m.with_session(m.facts.withColumn("browser_family", browser_family("browser_name")), _platforms(m))
        .groupBy("dt_hour", "page_url_path", "browser_family", "platform")
        .agg(F.sum("weight").cast("bigint").alias("purchase_cnt"))
        .select(
            "dt_hour",
            "page_url_path",
            product_label("page_url_path").alias("product"),
            "browser_family",
            "platform",
            "purchase_cnt",
        )
    )


def top_pages_by_browser_family(m: MartInputs) -> DataFrame:
    """The ten product pages with most purchases, split by browser family and platform."""
    # At most ten rows by construction.
    pages = F.broadcast(top10_pages(m).select("page_url_path"))
    per_session = (
        m.facts.join(pages, "page_url_path", "left_semi")
        .groupBy("click_id", "page_url_path", browser_family("browser_name").alias("browser_family"))
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        per_session.join(_platforms(m), "click_id")
        .groupBy("page_url_path", "browser_family", "platform")
        .agg(F.sum("weight").cast("bigint").alias("user_buy_cnt"))
    )


def cart_abandonment(m: MartInputs) -> DataFrame:
    """Per UTC day of a session's first view and device type: carts that never reached a confirmation.

    Counts sessions with a cart view, with a payment view, and those of the
    cart sessions that have a confirmation view; the abandonment rate is the
    share of cart sessions without one.  Sessions without a device row appear
    under device type 'unknown'.
    """
    sessions = m.views.groupBy("click_id").agg(
        F.min("event_timestamp").alias("first_view"),
        F.max((F.col("page_url_path") == CART_PATH).cast("int")).alias("has_cart"),
        F.max((F.col("page_url_path") == PAYMENT_PATH).cast("int")).alias("has_payment"),
        F.max((F.col("page_url_path") == CONFIRMATION_PATH).cast("int")).alias("has_confirmation"),
    )
    with_device = sessions.join(m.device.select("click_id", "device_type"), "click_id", "left")
    carts = with_device.where(F.col("has_cart") == 1)
    return (
        carts.groupBy(
            utc_day("first_view").alias("day"), F.coalesce("device_type", F.lit("unknown")).alias("device_type")
        )
        .agg(
            F.count(F.lit(1)).alias("cart_sessions"),
            F.sum("has_payment").cast("bigint").alias("payment_sessions"),
            F.sum("has_confirmation").cast("bigint").alias("confirmed_sessions"),
        )
        .withColumn("abandonment_rate", F.lit(1.0) - F.col("confirmed_sessions") / F.col("cart_sessions"))
    )
