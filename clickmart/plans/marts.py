"""The nine reporting tables (marts).

Every mart is a DataFrame function of :class:`MartInputs`, the shared
relations derived from the current event stores:

* ``views``  - page views (:func:`clickmart.operators.attribution.page_views`)
* ``facts``  - pre-aggregated purchase facts (``purchase_facts``)
* ``device`` / ``geo`` - one current row per session

Funnel marts count views; purchase marts sum purchase weights.  Joins to the
per-session tables happen after the rows have been reduced per session, so a
hot session never becomes a hot join partition of raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import funnel_counts, product_label, round_half_even
from clickmart.operators.attribution import hot_sessions, page_views, purchase_facts, session_activity
from clickmart.operators.skew import spread_join
from clickmart.operators.topk import top_k
from clickmart.schemas import FUNNEL_STEPS
from clickmart.sources.tables import EventStores

TOP_PAGES = 10


class MartInputs:
    """The shared relations all reports start from, built lazily from the stores.

    Any of them can be passed in precomputed (for example read back from a
    staging folder), in which case it is used as given.
    """

    def __init__(
        self,
        stores: EventStores,
        views: DataFrame | None = None,
        facts: DataFrame | None = None,
        device: DataFrame | None = None,
        geo: DataFrame | None = None,
        sessions: DataFrame | None = None,
    ):
        self.stores = stores
        self._views, self._facts, self._device, self._geo, self._sessions = views, facts, device, geo, sessions

    @property
    def views(self) -> DataFrame:
        if self._views is None:
            self._views = page_views(self.stores)
        return self._views

    @property
    def facts(self) -> DataFrame:
        if self._facts is None:
            self._facts = purchase_facts(self.views, self.sessions)
        return self._facts

    @property
    def sessions(self) -> DataFrame:
        """Confirmed sessions with their numbers of confirmations and product views."""
        if self._sessions is None:
            self._sessions = session_activity(self.views)
        return self._sessions

    def with_session(self, purchases: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Purchase rows joined to ``lookup``, one row per session, with very large sessions spread over tasks.

        For rows by hour.  Once the hours are summed up, a session has no more
        rows than there are pages or campaigns, and a plain join does.
        """
        spread_by = [c for c in purchases.columns if c != "click_id"]
        return spread_join(purchases, lookup, "click_id", hot_sessions(self.sessions), spread_by, how)

    @property
    def device(self) -> DataFrame:
        if self._device is None:
            self._device = self.stores.current(
                "device_events", ["click_id", "user_custom_id", "device_type", "os_name", "os"]
            )
        return self._device

    @property
    def geo(self) -> DataFrame:
        if self._geo is None:
            self._geo = self.stores.current("geo_events", ["click_id", "geo_region_name"])
        return self._geo


def _weight_sum(alias: str) -> F.Column:
    return F.sum("weight").cast("bigint").alias(alias)


def events_per_hour(m: MartInputs) -> DataFrame:
    """rep1: views at each funnel step per hour."""
    return m.views.groupBy("dt_hour").agg(*funnel_counts("page_url_path"))


def events_per_hour_browser_device(m: MartInputs) -> DataFrame:
    """rep6_1: views at each funnel step per hour, browser and device type."""
    per_session = m.views.groupBy("click_id", "dt_hour", "browser_name").agg(*funnel_counts("page_url_path"))
    return (
        per_session.join(m.device.select("click_id", "device_type"), "click_id")
        .groupBy("dt_hour", "browser_name", "device_type")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in FUNNEL_STEPS])
    )


def products_per_hour(m: MartInputs) -> DataFrame:
    """rep2: purchases per hour of the product view and page (no device needed)."""
    return (
        m.facts.groupBy("dt_hour", "page_url_path")
        .agg(_weight_sum("purchase_cnt"))
        .select("dt_hour", product_label("page_url_path").alias("product"), "purchase_cnt")
    )


def page_purchases(m: MartInputs) -> DataFrame:
    """Purchases per product page, counting only sessions with a device row."""
    per_session = m.facts.groupBy("click_id", "page_url_path").agg(F.sum("weight").alias("weight"))
    return (
        per_session.join(m.device.select("click_id"), "click_id", "left_semi")
        .groupBy("page_url_path")
        .agg(_weight_sum("user_buy_cnt"))
    )


def top10_pages(m: MartInputs) -> DataFrame:
    """rep3: the ten pages with most purchases; ties by path ascending."""
    return top_k(page_purchases(m), "user_buy_cnt", ["page_url_path"], TOP_PAGES)


def buys_by_source(m: MartInputs) -> DataFrame:
    """rep4: purchases by the product view's own source and campaign."""
    per_session = m.facts.groupBy("click_id", "utm_source", "utm_campaign").agg(F.sum("weight").alias("weight"))
    return (
        per_session.join(m.device.select("click_id"), "click_id", "left_semi")
        .groupBy("utm_source", "utm_campaign")
        .agg(_weight_sum("user_buy_cnt"))
    )


def users_segment(m: MartInputs) -> DataFrame:
    """rep5: share of all counted visitors reached through each source."""
    sources = m.views.select("click_id", "utm_source").distinct()
    visitor_sources = (
        sources.join(m.device.select("click_id", "user_custom_id"), "click_id")
        .select("utm_source", "user_custom_id")
        .distinct()
    )
    per_source = visitor_sources.groupBy("utm_source").agg(F.count(F.lit(1)).alias("user_cnt"))
    # One row by construction, so broadcasting it is bounded.
    total = visitor_sources.agg(F.count_distinct("user_custom_id").alias("user_total_cnt"))
    return per_source.crossJoin(F.broadcast(total)).select(
        "utm_source",
        F.col("user_cnt").cast("bigint").alias("user_cnt"),
        F.col("user_total_cnt").cast("bigint").alias("user_total_cnt"),
        round_half_even(F.col("user_cnt") / F.col("user_total_cnt"), 3).alias("share"),
    )


def products_per_hour_browser_device(m: MartInputs) -> DataFrame:
    """rep2 split by the view's browser and the session's device type."""
    return (
        m.with_session(m.facts, m.device)
        .groupBy("dt_hour", "page_url_path", "browser_name", "device_type")
        .agg(_weight_sum("purchase_cnt"))
        .select(
            "dt_hour", product_label("page_url_path").alias("product"), "browser_name", "device_type", "purchase_cnt"
        )
    )


def top10_pages_browser_device(m: MartInputs, top: DataFrame | None = None) -> DataFrame:
    """rep3_top10 pages split by browser and device type (the global ten, not per group)."""
    top = top if top is not None else top10_pages(m)
    # At most ten rows by construction.
    pages = F.broadcast(top.select("page_url_path"))
    per_session = (
        m.facts.join(pages, "page_url_path", "left_semi")
        .groupBy("click_id", "page_url_path", "browser_name")
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        per_session.join(m.device, "click_id")
        .groupBy("page_url_path", "browser_name", "device_type")
        .agg(_weight_sum("user_buy_cnt"))
    )


def buyer_profile(m: MartInputs) -> DataFrame:
    """rep6_4: purchases by region, device type, operating system and page."""
    per_session = m.facts.groupBy("click_id", "page_url_path").agg(F.sum("weight").alias("weight"))
    return (
        per_session.join(m.device, "click_id")
        .join(m.geo, "click_id")
        .groupBy("geo_region_name", "device_type", "os_name", "os", "page_url_path")
        .agg(_weight_sum("user_buy_cnt"))
    )


MART_BUILDERS = {
    "rep1_events_per_hour": events_per_hour,
    "rep2_products_per_hour": products_per_hour,
    "rep3_top10_pages_buy": top10_pages,
    "rep4_buys_source": buys_by_source,
    "rep5_users_segment": users_segment,
    "rep6_1_events_per_our_browsers": events_per_hour_browser_device,
    "rep2_products_per_hour_browsers": products_per_hour_browser_device,
    "rep3_top10_pages_buy_browser": top10_pages_browser_device,
    "rep6_4_profile": buyer_profile,
}
