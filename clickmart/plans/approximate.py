"""Cheap estimates for dashboards: distinct visitors, heavy-hitter pages, quantiles.

Distinct counts use HyperLogLog sketches of 2**14 buckets, with a relative
standard deviation below 1 %, that count small groups exactly; each group keeps a fixed-size sketch instead of a set of ids, and the
sketches merge map-side before the shuffle.  Quantiles use Spark's
Greenwald-Khanna summaries (``percentile_approx``), which return values that
occur in the data, with a rank error of at most n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.plans.marts import MartInputs

SKETCH_BITS = 14
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def _distinct(column: str) -> Column:
    """Estimated number of different values; 0 for a group without any."""
    # Hashed first, since sketches leave out empty text, which is a value here.
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS))
    return F.coalesce(estimate, F.lit(0)).cast("double")


def _visitor_sources(m: MartInputs) -> DataFrame:
    sources = m.views.select("click_id", "utm_source").distinct()
    return sources.join(m.device.select("click_id", "user_custom_id"), "click_id")


def visitors_per_source(m: MartInputs) -> DataFrame:
    """Estimated distinct visitors per source and overall (the rep5 population)."""
    counted = _visitor_sources(m)
    per_source = counted.groupBy("utm_source").agg(
        _distinct("user_custom_id").alias("user_cnt_est")
    )
    # One row by construction.
    total = counted.agg(_distinct("user_custom_id").alias("total_est"))
    return per_source.crossJoin(F.broadcast(total))


def hourly_visitors(m: MartInputs) -> DataFrame:
    """Estimated distinct visitors and sessions per hour with a view."""
    per_session = m.views.select("dt_hour", "click_id").distinct()
    with_visitor = per_session.join(m.device.select("click_id", "user_custom_id"), "click_id", "left")
    return with_visitor.groupBy("dt_hour").agg(
        _distinct("user_custom_id").alias("visitors_est"),
        _distinct("click_id").alias("sessions_est"),
    )


def top_products(m: MartInputs, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Product pages holding at least ``share`` of all attributed purchases.

    Per-page sums are a partial aggregate over the purchase facts, so they are
    exact at the cost of one small shuffle keyed by page; the total is a one-row
    aggregate.  The answer therefore meets any error bound, and only pages at or
    above the share are returned.
    """
    per_session = m.facts.groupBy("click_id", "page_url_path").agg(F.sum("weight").alias("weight"))
    pages = (
        per_session.join(m.device.select("click_id"), "click_id", "left_semi")
        .groupBy("page_url_path")
        .agg(F.sum("weight").alias("purchases"))
    )
    total = pages.agg(F.sum("purchases").alias("_total"))
    return (
        pages.crossJoin(F.broadcast(total))
        .where(F.col("purchases") >= F.lit(share) * F.col("_total"))
        .select("page_url_path", F.col("purchases").cast("double").alias("purchase_est"))
    )


def session_length_quantiles(m: MartInputs) -> DataFrame:
    """Approximate quantiles of views per session and session duration in seconds."""
    sessions = m.views.groupBy("click_id").agg(
        F.count(F.lit(1)).alias("views"),
        (F.unix_seconds(F.max("event_timestamp")) - F.unix_seconds(F.min("event_timestamp"))).alias("duration_s"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    summary = sessions.agg(
        F.percentile_approx("views", qs, QUANTILE_ACCURACY).alias("v"),
        F.percentile_approx("duration_s", qs, QUANTILE_ACCURACY).alias("d"),
    )
    return summary.select(F.posexplode(qs).alias("i", "q"), "v", "d").select(
        F.col("q").cast("double").alias("q"),
        F.col("v")[F.col("i")].cast("double").alias("views_q"),
        F.col("d")[F.col("i")].cast("double").alias("duration_q"),
    )
