"""Behavioural models: automated sessions, traffic anomalies, purchase propensity.

All features are per-session or per-hour aggregates computed with partial
aggregation, so a very long session costs no more than its share of the scan.
Thresholds are learned from the data itself (medians and median absolute
deviations), never fixed to one data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.columns import CART_PATH, CONFIRMATION_PATH, is_product, page_stage
from clickmart.plans.marts import MartInputs
from clickmart.schemas import EPOCH, ZERO_UUID
from clickmart.sources.warehouse import cut_lineage, scratch_root

# Scale factor that turns a median absolute deviation into a standard deviation
# for normally distributed data.
MAD_TO_SIGMA = 1.4826
# Least standard deviation of log-views, for data in which most sessions are equally long.
LEAST_SPREAD = 0.25


def _robust_z(value: F.Column, median: F.Column, mad: F.Column) -> F.Column:
    return (value - median) / F.greatest(F.lit(MAD_TO_SIGMA) * mad, F.lit(LEAST_SPREAD))


# Automated sessions -----------------------------------------------------------------------

VOLUME_Z = 6.0
LONG_SESSION_S = 24 * 3600
LONG_SESSION_MIN_VIEWS = 50
CHECKOUT_LOOP_CONFIRMATIONS = 3


def session_features(m: MartInputs) -> DataFrame:
    """Per-session activity features from the page views."""
    per_page = m.views.groupBy("click_id", "page_url_path").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_timestamp").alias("first"),
        F.max("event_timestamp").alias("last"),
    )
    return per_page.groupBy("click_id").agg(
        F.sum("n").cast("bigint").alias("views"),
        F.count(F.lit(1)).alias("distinct_pages"),
        F.sum(F.when(is_product("page_url_path"), F.col("n")).otherwise(0)).cast("bigint").alias("product_views"),
        F.sum(F.when(F.col("page_url_path") == CART_PATH, F.col("n")).otherwise(0)).cast("bigint").alias("cart_views"),
        F.sum(F.when(F.col("page_url_path") == CONFIRMATION_PATH, F.col("n")).otherwise(0))
        .cast("bigint")
        .alias("confirmations"),
        (F.unix_seconds(F.max("last")) - F.unix_seconds(F.min("first"))).alias("duration_s"),
    )


def automated_sessions(m: MartInputs) -> DataFrame:
    """Score every session for signs of automation.

    Signals: far more views than sessions usually have (robust z-score of
    log-views above 6), activity spread over more than a day with many views,
    repeated checkouts (three or more confirmations), a missing session id,
    and a device row without visitor id and with the all-zero cookie.  A session
    is flagged when at least two signals fire, or when its volume alone is
    extreme (z above twice the threshold).
    """
    features = session_features(m)
    log_views = F.log1p(F.col("views").cast("double"))
    stats = features.agg(
        F.percentile_approx(log_views, 0.5, 10_000).alias("_med"),
    )
    with_med = features.crossJoin(F.broadcast(stats))  # one-row aggregate
    mad = with_med.agg(
        F.percentile_approx(F.abs(F.log1p(F.col("views").cast("double")) - F.col("_med")), 0.5, 10_000).alias("_mad")
    )
    scored = with_med.crossJoin(F.broadcast(mad))  # one-row aggregate
    device = m.stores.current("device_events", ["click_id", "user_custom_id", "user_domain_id"])
    scored = scored.join(device, "click_id", "left")
    volume_z = _robust_z(log_views, F.col("_med"), F.col("_mad"))
    signals = {
        "high_volume": volume_z > VOLUME_Z,
        "long_session": (F.col("duration_s") > LONG_SESSION_S) & (F.col("views") >= LONG_SESSION_MIN_VIEWS),
        "checkout_loop": F.col("confirmations") >= CHECKOUT_LOOP_CONFIRMATIONS,
        "missing_session_id": F.col("click_id") == ZERO_UUID,
        "anonymous_device": (F.col("user_custom_id") == "") & (F.col("user_domain_id") == ZERO_UUID),
    }
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in signals.items()]), lambda x: x.isNotNull()
    )
    hours = F.greatest(F.col("duration_s") / 3600.0, F.lit(1.0 / 60))
    return scored.select(
        "click_id",
        "views",
        "distinct_pages",
        "product_views",
        "cart_views",
        "confirmations",
        "duration_s",
        (F.col("views") / hours).alias("views_per_hour"),
        volume_z.alias("volume_z"),
        reasons.alias("reasons"),
        F.size(reasons).alias("score"),
        ((F.size(reasons) >= 2) | (volume_z > 2 * VOLUME_Z)).alias("is_automated"),
    )


# Hourly traffic anomalies ---------------------------------------------------------------

ANOMALY_Z = 4.0


def hourly_traffic_anomalies(m: MartInputs) -> DataFrame:
    """Flag hours whose views or purchases depart from the weekly pattern.

    Sessions flagged by :func:`automated_sessions` are left out.  Every hour
    between the first and last hour with a timed view is scored, empty hours
    included (as zeros), but for whole weeks without a view: a single wrong date
    would otherwise add years of them.  The expected value of an hour is the
    median of the same UTC weekday-and-hour slot over all weeks.  Scores are
    robust z-scores on variance-stabilised counts (Anscombe's square-root
    transform), with the slot's median absolute deviation as spread, never
    below one.  The windows run over one row per hour of the period (168
    slots), not over events.  An hour is anomalous when either measure lies
    more than four robust standard deviations from its slot's median.
    """
    # Automated sessions follow their own schedule and multiply purchase weights;
    # the weekly pattern is learned on the remaining, human traffic.  A view
    # without a recorded time carries the epoch default and has no real hour.
    robots = automated_sessions(m).where("is_automated").select("click_id")
    epoch = F.lit(EPOCH).cast("timestamp")
    human_views = m.views.join(robots, "click_id", "left_anti").where(F.col("event_timestamp") != epoch)
    views = human_views.groupBy("dt_hour").agg(F.count(F.lit(1)).alias("views"))
    purchases = (
        m.facts.join(robots, "click_id", "left_anti")
        .where(F.col("dt_hour") != epoch)
        .groupBy("dt_hour")
        .agg(F.sum("weight").alias("purchases"))
    )
    bounds = views.agg(F.min("dt_hour").alias("lo"), F.max("dt_hour").alias("hi"))
    # Weeks start on Monday, three days before 1970-01-01; each with a view gives 168 hours.
    week = F.floor((F.unix_seconds("dt_hour") + 3 * 86400) / (7 * 86400))
    hour = F.timestamp_seconds(F.col("_week") * 7 * 86400 - 3 * 86400 + F.col("_hour") * 3600)
    grid = (
        views.select(week.alias("_week"))
        .distinct()
        .select("_week", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("_hour"))
        .select(hour.alias("dt_hour"))
        .join(F.broadcast(bounds), F.col("dt_hour").between(F.col("lo"), F.col("hi")))  # one-row aggregate
        .select("dt_hour")
    )
    hourly = (
        grid.join(views, "dt_hour", "left")
        .join(purchases, "dt_hour", "left")
        .select(
            "dt_hour",
            F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
            F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
            # UTC weekday and hour, independent of the session time zone
            # (1970-01-01 was a Thursday).
            F.pmod(F.floor(F.unix_seconds("dt_hour") / 86400) + 3, 7).alias("_dow"),
            F.pmod(F.floor(F.unix_seconds("dt_hour") / 3600), 24).alias("_hod"),
        )
    )
    slot = Window.partitionBy("_dow", "_hod")
    scored = hourly
    for measure in ("views", "purchases"):
        # Anscombe's transform makes Poisson-like counts roughly unit-variance,
        # so one threshold fits quiet night hours and busy evening hours alike.
        stable = F.lit(2.0) * F.sqrt(F.col(measure) + F.lit(0.375))
        scored = (
            scored.withColumn(f"_t_{measure}", stable)
            .withColumn(f"expected_{measure}", F.median(measure).over(slot).cast("double"))
            .withColumn(f"_tm_{measure}", F.median(f"_t_{measure}").over(slot))
        )
        spread = F.median(F.abs(F.col(f"_t_{measure}") - F.col(f"_tm_{measure}"))).over(slot)
        scored = scored.withColumn(
            f"{measure}_score",
            (F.col(f"_t_{measure}") - F.col(f"_tm_{measure}")) / F.greatest(F.lit(MAD_TO_SIGMA) * spread, F.lit(1.0)),
        )
    return scored.select(
        "dt_hour",
        "views",
        "purchases",
        "expected_views",
        "expected_purchases",
        "views_score",
        "purchases_score",
        ((F.abs("views_score") > ANOMALY_Z) | (F.abs("purchases_score") > ANOMALY_Z)).alias("is_anomaly"),
    )


# Purchase propensity ----------------------------------------------------------------------

EARLY_VIEWS = 3
#: Share of the sessions, the latest ones, that the model does not learn from.
HELD_OUT_SHARE = 0.15
HASHED_FEATURES = 1 << 14


def propensity_features(m: MartInputs) -> DataFrame:
    """Per session: its first views' funnel steps, device, entry source, region and outcome.

    Early pages are the first three views that are not a confirmation, so the
    features never contain the outcome.  ``row_number`` with a limit is planned
    as a group limit on both sides of the shuffle, so each task sends at most
    three rows per session.
    """
    early = m.views.where(F.col("page_url_path") != CONFIRMATION_PATH)
    order = Window.partitionBy("click_id").orderBy("event_timestamp", "event_id")
    firsts = early.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= EARLY_VIEWS)
    stage = F.coalesce(page_stage("page_url_path"), F.lit("other"))
    early_features = firsts.groupBy("click_id").agg(
        *[F.max(F.when(F.col("_n") == i, stage)).alias(f"step{i}") for i in range(1, EARLY_VIEWS + 1)],
        F.max(F.when(F.col("_n") == 1, F.col("utm_source"))).alias("entry_source"),
        F.count_if(is_product("page_url_path")).alias("early_product_views"),
    )
    outcome = m.views.groupBy("click_id").agg(
        F.min("event_timestamp").alias("first_event"),
        F.max((F.col("page_url_path") == CONFIRMATION_PATH).cast("int")).alias("confirmed"),
    )
    return (
        outcome.join(early_features, "click_id", "left")
        .join(m.device.select("click_id", "device_type"), "click_id", "left")
        .join(m.geo, "click_id", "left")
        .select(
            "click_id",
            "first_event",
            *[F.coalesce(f"step{i}", F.lit("none")).alias(f"step{i}") for i in range(1, EARLY_VIEWS + 1)],
            F.coalesce(F.nullif("entry_source", F.lit("")), F.lit("none")).alias("entry_source"),
            F.coalesce("early_product_views", F.lit(0)).cast("double").alias("early_product_views"),
            F.coalesce(F.nullif("device_type", F.lit("")), F.lit("unknown")).alias("device_type"),
            F.coalesce(F.nullif("geo_region_name", F.lit("")), F.lit("unknown")).alias("geo_region_name"),
            F.col("confirmed").cast("double").alias("confirmed"),
        )
    )


CATEGORICAL = [f"step{i}" for i in range(1, EARLY_VIEWS + 1)] + ["entry_source", "device_type", "geo_region_name"]


def purchase_propensity(m: MartInputs, held_out_share: float = HELD_OUT_SHARE) -> DataFrame:
    """Probability that a session reaches a confirmation, from its early behaviour.

    A logistic regression (Spark ML) on hashed features is trained on all but the
    latest ``held_out_share`` of the sessions and scores every session;
    ``in_training`` tells which sessions the model saw.  Where those all ended
    alike, or there are none, every session gets their smoothed share of
    confirmations.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher
    from pyspark.ml.functions import vector_to_array

    features = propensity_features(m)
    features = cut_lineage(features, scratch_root(features.sparkSession, "propensity"))
    start = F.unix_micros("first_event")
    cutoff = features.agg(F.percentile_approx(start, 1 - held_out_share, 10_000)).first()[0]
    labelled = features.withColumn("in_training", F.coalesce(start < F.lit(cutoff), F.lit(False)))
    training = labelled.where("in_training")
    sessions, confirmed = training.agg(F.count(F.lit(1)), F.coalesce(F.sum("confirmed"), F.lit(0.0))).first()
    if 0 < confirmed < sessions:
        hasher = FeatureHasher(
            inputCols=[*CATEGORICAL, "early_product_views"], outputCol="x", numFeatures=HASHED_FEATURES
        )
        learner = LogisticRegression(featuresCol="x", labelCol="confirmed", maxIter=50, regParam=0.01)
        scored = learner.fit(hasher.transform(training)).transform(hasher.transform(labelled))
        propensity = vector_to_array("probability")[1]
    else:
        scored, propensity = labelled, F.lit((confirmed + 1) / (sessions + 2))
    return scored.select(
        "click_id",
        "first_event",
        *CATEGORICAL,
        propensity.alias("propensity"),
        F.col("confirmed").cast("int").alias("confirmed"),
        "in_training",
    )
