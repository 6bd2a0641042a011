"""Jobs over a table folder.

Every function here takes a Spark session and a table folder (one
``<table>.parquet`` per table) and returns the job's result as a DataFrame.
They are the entry points a scheduler or notebook calls; the logic lives in
:mod:`clickmart.operators`, :mod:`clickmart.plans`, :mod:`clickmart.sources`
and :mod:`clickmart.streaming`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import attribution
from clickmart.operators.latest import current_rows
from clickmart.plans import analytics, approximate, behaviour, journeys, marts, pipeline, quality, restatements, visitors
from clickmart.plans.erasure import without_erased
from clickmart.schemas import EVENT_TABLES, store_schema
from clickmart.sources import landing
from clickmart.sources.tables import EventStores, read_table, table_path
from clickmart.sources.warehouse import TableStore, scratch_root
from clickmart.streaming import incremental, landing_stream


def _inputs(spark: SparkSession, folder: str) -> marts.MartInputs:
    return marts.MartInputs(EventStores.from_folder(spark, folder))


# Current state of the stores -------------------------------------------------


def current_browser_events(spark: SparkSession, folder: str) -> DataFrame:
    """Current row of every event_id in browser_events."""
    return EventStores.from_folder(spark, folder).current("browser_events")


def current_location_events(spark: SparkSession, folder: str) -> DataFrame:
    """Current row of every event_id in location_events."""
    return EventStores.from_folder(spark, folder).current("location_events")


def current_device_events(spark: SparkSession, folder: str) -> DataFrame:
    """Current row of every click_id in device_events."""
    return EventStores.from_folder(spark, folder).current("device_events")


def current_geo_events(spark: SparkSession, folder: str) -> DataFrame:
    """Current row of every click_id in geo_events."""
    return EventStores.from_folder(spark, folder).current("geo_events")


# Shared relations --------------------------------------------------------------


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every current event with its page and campaign values."""
    return _inputs(spark, folder).views


def session_confirmations(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed sessions and their number of confirmation views."""
    return attribution.session_confirmations(_inputs(spark, folder).views)


def purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Product views of confirmed sessions, weighted by the session's confirmations."""
    return attribution.purchase_attribution(_inputs(spark, folder).views)


# The nine reporting tables ---------------------------------------------------------


def events_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Views at each funnel step per hour (rep1_events_per_hour)."""
    return marts.events_per_hour(_inputs(spark, folder))


def products_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per hour of the product view and page (rep2_products_per_hour)."""
    return marts.products_per_hour(_inputs(spark, folder))


def top10_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten product pages with most purchases (rep3_top10_pages_buy)."""
    return marts.top10_pages(_inputs(spark, folder))


def buys_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases by the product view's source and campaign (rep4_buys_source)."""
    return marts.buys_by_source(_inputs(spark, folder))


def users_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all visitors reached through each source (rep5_users_segment)."""
    return marts.users_segment(_inputs(spark, folder))


def events_per_hour_browser_device(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel per hour, browser and device type (rep6_1_events_per_our_browsers)."""
    return marts.events_per_hour_browser_device(_inputs(spark, folder))


def products_per_hour_browser_device(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per hour and page by browser and device type (rep2_products_per_hour_browsers)."""
    return marts.products_per_hour_browser_device(_inputs(spark, folder))


def top10_pages_browser_device(spark: SparkSession, folder: str) -> DataFrame:
    """The global top ten pages split by browser and device type (rep3_top10_pages_buy_browser)."""
    return marts.top10_pages_browser_device(_inputs(spark, folder))


def buyer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases by region, device type, operating system and page (rep6_4_profile)."""
    return marts.buyer_profile(_inputs(spark, folder))


# Further reports over views and purchases ------------------------------------------


def page_stage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every view with its funnel step."""
    return analytics.page_stage_events(_inputs(spark, folder))


def product_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Product page paths, their report labels and view counts."""
    return analytics.product_labels(_inputs(spark, folder))


def funnel_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly funnel with the page path as a further key."""
    return analytics.funnel_by_page(_inputs(spark, folder))


def lead_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly browser/device funnel with confirmations per product view."""
    return analytics.lead_ratio(_inputs(spark, folder))


def daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily funnel with sessions and confirmed sessions."""
    return analytics.daily_funnel(_inputs(spark, folder))


def purchases_per_visitor(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, distinct products and sessions of every buying visitor."""
    return analytics.purchases_per_visitor(_inputs(spark, folder))


def top_products_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten product pages with most purchases on each day."""
    return analytics.top_products_per_day(_inputs(spark, folder))


def hourly_active_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Views, sessions and visitors per hour."""
    return analytics.hourly_active_visitors(_inputs(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per session."""
    return analytics.session_summary(_inputs(spark, folder))


def source_campaign_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per source and campaign and the share that confirmed."""
    return analytics.source_campaign_conversion(_inputs(spark, folder))


def unique_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """One purchase per visitor and product page, with its first view."""
    return analytics.unique_purchases(_inputs(spark, folder))


def orphan_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the reports drop for a missing partner record, per check."""
    return analytics.orphan_events(_inputs(spark, folder))


# Data quality and history ------------------------------------------------------------


def row_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """A 64-bit fingerprint of every stored browser row."""
    return quality.row_fingerprint(EventStores.from_folder(spark, folder).browser)


def validity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of each session's device record."""
    return quality.validity_history(EventStores.from_folder(spark, folder).device)


def key_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per location column, events whose value changed after their first load."""
    return quality.key_change_audit(EventStores.from_folder(spark, folder).location)


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: rows, first arrivals and late first arrivals."""
    return quality.late_arrivals_report(EventStores.from_folder(spark, folder).browser)


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows and keys in each store."""
    return quality.duplicate_rows_report(EventStores.from_folder(spark, folder))


def column_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Null and empty counts for every column of the stores."""
    return quality.column_quality_summary(EventStores.from_folder(spark, folder))


# Landing snapshot and warehouse jobs ---------------------------------------------------
#
# The jobs below write.  Run on a table folder, they work in a new warehouse
# folder under the session's checkpoint folder, whose stores start from the
# folder's event tables (referenced, not copied), and return what they published.


def _landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def _new_warehouse(spark: SparkSession, purpose: str) -> pipeline.Warehouse:
    return pipeline.Warehouse(spark, scratch_root(spark, purpose))


def archive_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The RAW table each landing archive feeds, from its file name."""
    return landing.archive_routes(_landing_lines(spark, folder))


def _loaded(spark: SparkSession, folder: str, entry: str) -> DataFrame:
    wh = _new_warehouse(spark, "landing-load")
    pipeline.load_snapshot(wh, _landing_lines(spark, folder))
    return wh.raw(entry)


def landing_load_browser_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing snapshot and return its RAW browser_events rows."""
    return _loaded(spark, folder, "browser_events")


def landing_load_location_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing snapshot and return its RAW location_events rows."""
    return _loaded(spark, folder, "location_events")


def landing_load_device_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing snapshot and return its RAW device_events rows."""
    return _loaded(spark, folder, "device_events")


def landing_load_geo_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing snapshot and return its RAW geo_events rows."""
    return _loaded(spark, folder, "geo_events")


def landing_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing snapshot and return its per-member load report."""
    return _loaded(spark, folder, "load_report")


def landing_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing snapshot and return its quarantined bad lines."""
    return _loaded(spark, folder, "quarantine")


def _promoted(spark: SparkSession, folder: str, table: str) -> DataFrame:
    wh = _new_warehouse(spark, "promote")
    wh.store(table).create({"initial": [table_path(folder, table)]})
    lines = _landing_lines(spark, folder)
    pipeline.load_snapshot(wh, lines)
    pipeline.promote(wh, table, pipeline.snapshot_load_time(lines))
    return current_rows(wh.store(table).read(), table)


def promote_browser_events(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the snapshot into the browser_events store; return its current rows."""
    return _promoted(spark, folder, "browser_events")


def promote_location_events(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the snapshot into the location_events store; return its current rows."""
    return _promoted(spark, folder, "location_events")


def promote_device_events(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the snapshot into the device_events store; return its current rows."""
    return _promoted(spark, folder, "device_events")


def promote_geo_events(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the snapshot into the geo_events store; return its current rows."""
    return _promoted(spark, folder, "geo_events")


def bootstrap_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Create the four stores from the landing snapshot; return rows written."""
    wh = _new_warehouse(spark, "bootstrap")
    lines = _landing_lines(spark, folder)
    return pipeline.bootstrap(wh, lines, pipeline.snapshot_load_time(lines))


def compact_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stores to their current rows; return rows kept."""
    wh = _new_warehouse(spark, "compact")
    wh.attach_stores(folder)
    return pipeline.compact(wh)


def refresh_all_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute and publish the nine reporting tables; return their row counts."""
    wh = _new_warehouse(spark, "refresh")
    wh.attach_stores(folder)
    return pipeline.refresh_marts(wh, wh.stores())


def landing_to_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Load, promote and refresh end to end; return the reporting tables' row counts."""
    wh = _new_warehouse(spark, "end-to-end")
    wh.attach_stores(folder)
    return pipeline.run_snapshot(wh, _landing_lines(spark, folder))


# Continuous jobs ---------------------------------------------------------------------------
#
# Run on a table folder, the streams read the folder's tables as their input
# files, process everything available and stop; their state and checkpoints live
# in a new folder under the session's checkpoint folder.


def _table_files(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet*"


def stream_hourly_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the hourly funnel from streamed browser and location rows."""
    root = scratch_root(spark, "stream-funnel")
    stream = incremental.tagged_union(
        incremental.table_stream(spark, _table_files(folder, "browser_events"), "browser_events"),
        incremental.table_stream(spark, _table_files(folder, "location_events"), "location_events"),
    )
    incremental.run_to_end(incremental.maintain_hourly_funnel(spark, stream, root, f"{root}/_checkpoint"))
    return incremental.hourly_funnel_report(spark, root)


def stream_products_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly purchases from streamed browser and location rows."""
    root = scratch_root(spark, "stream-products")
    stream = incremental.tagged_union(
        incremental.table_stream(spark, _table_files(folder, "browser_events"), "browser_events"),
        incremental.table_stream(spark, _table_files(folder, "location_events"), "location_events"),
    )
    incremental.run_to_end(incremental.maintain_products_per_hour(spark, stream, root, f"{root}/_checkpoint"))
    return incremental.products_per_hour_report(spark, root)


def stream_latest_location(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed location rows into a current-state table."""
    root = scratch_root(spark, "stream-location")
    state = TableStore(spark, f"{root}/state", store_schema("location_events"))
    stream = incremental.table_stream(spark, _table_files(folder, "location_events"), "location_events")
    incremental.run_to_end(incremental.latest_location_stream(stream, state, f"{root}/_checkpoint"))
    return current_rows(state.read(), "location_events")


def stream_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest streamed landing lines; return accepted rows and rejected members per table."""
    root = scratch_root(spark, "stream-landing")
    raw = landing_stream.StreamedRaw(spark, root)
    stream = landing_stream.lines_stream(spark, _table_files(folder, "landing_lines"))
    incremental.run_to_end(landing_stream.ingest_landing(stream, raw, f"{root}/_checkpoint"))
    return raw.summary()


def stream_promote_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Promote streamed landing lines into the stores; return appended rows and current keys."""
    wh = _new_warehouse(spark, "stream-promote")
    wh.attach_stores(folder)
    stores = {t: wh.store(t) for t in EVENT_TABLES}
    stream = landing_stream.lines_stream(spark, _table_files(folder, "landing_lines"))
    incremental.run_to_end(landing_stream.promote_landing(stream, stores, f"{wh.root}/_checkpoint", admit=partial(without_erased, wh)))
    return landing_stream.promotion_summary(stores)


# Estimates, identity clusters and page flow -----------------------------------------------


def approx_visitors_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct visitors per source and overall."""
    return approximate.visitors_per_source(_inputs(spark, folder))


def approx_hourly_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct visitors and sessions per hour."""
    return approximate.hourly_visitors(_inputs(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product pages holding at least 1 % of all purchases."""
    return approximate.top_products(_inputs(spark, folder))


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of views per session and session duration."""
    return approximate.session_length_quantiles(_inputs(spark, folder))


def visitor_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of visitor ids and cookie ids seen together."""
    return journeys.visitor_identity_components(_inputs(spark, folder), scratch_root(spark, "identity"))


def page_transition_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of pages over session page transitions."""
    return journeys.page_transition_rank(_inputs(spark, folder), scratch_root(spark, "pagerank"))


# Behavioural models ----------------------------------------------------------------------


def automated_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Automation score and flag of every session."""
    return behaviour.automated_sessions(_inputs(spark, folder))


def hourly_traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose views or purchases depart from the weekly pattern."""
    return behaviour.hourly_traffic_anomalies(_inputs(spark, folder))


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's modelled chance to reach a confirmation."""
    return behaviour.purchase_propensity(_inputs(spark, folder))


def funnel_by_browser_family(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly funnel by browser family and phone or other device."""
    return analytics.funnel_by_browser_family(_inputs(spark, folder))


def purchases_by_browser_family(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly purchases of each product page by browser family and phone or other device."""
    return analytics.purchases_by_browser_family(_inputs(spark, folder))


def top_pages_by_browser_family(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most bought product pages by browser family and phone or other device."""
    return analytics.top_pages_by_browser_family(_inputs(spark, folder))


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Cart sessions per day and device type that never confirmed."""
    return analytics.cart_abandonment(_inputs(spark, folder))


# Sessions and visitors over time ------------------------------------------------------------


def session_step_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, sessions that went through product, cart, payment and confirmation in that order."""
    return visitors.session_step_reach(_inputs(spark, folder))


def weekly_visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per week of the first visit, visitors who came back in each later week."""
    return visitors.weekly_visitor_retention(_inputs(spark, folder))


def first_purchase_journey(spark: SparkSession, folder: str) -> DataFrame:
    """For every buyer, the source that first brought them and the way to their first purchase."""
    return visitors.first_purchase_journey(_inputs(spark, folder))


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors who bought in more than one week, with what they bought again."""
    return visitors.repeat_buyers(_inputs(spark, folder))


def also_bought_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every product page, the ten others most often bought by the same visitors."""
    return visitors.also_bought_products(_inputs(spark, folder))


def purchase_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each load changed the daily purchase totals given before."""
    return restatements.purchase_restatements(EventStores.from_folder(spark, folder))


def page_entries_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, how often visits start, end or bounce there and how long visitors stay."""
    return visitors.page_entries_exits(_inputs(spark, folder))


def flat_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the wide table of all page views; return it."""
    wh = _new_warehouse(spark, "flat-events")
    wh.attach_stores(folder)
    return pipeline.refresh_flat_events(wh)
