"""Behavioural models: the automated monitor is flagged, spikes are flagged, scores beat chance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickmart.plans import behaviour, marts
from clickmart.sources.tables import EventStores
from builders import stores_from
from conftest import table_folder


def test_monitor_session_is_flagged(spark):
    inputs = marts.MartInputs(EventStores.from_folder(spark, table_folder("sf0.01")))
    scores = behaviour.automated_sessions(inputs)
    top = scores.orderBy(F.col("views").desc()).first()
    assert top["is_automated"]
    flagged = scores.where("is_automated").count()
    # Automated traffic is the exception, not the rule.
    assert flagged <= 0.01 * scores.count()


def test_injected_spike_is_an_anomaly(spark):
    stores = EventStores.from_folder(spark, table_folder("sf0.01"))
    spike_hour = dt.datetime(2025, 4, 9, 3, tzinfo=dt.timezone.utc)
    # 300 made-up views of the home page within one night hour.
    extra_browser = spark.createDataFrame(
        [
            (f"ffffffff-0000-4000-8000-{i:012d}", spike_hour + dt.timedelta(seconds=i), "pageview",
             "ffffffff-0000-4000-9000-000000000001", "Chrome", "agent", "en-US", spike_hour + dt.timedelta(days=6))
            for i in range(300)
        ],
        stores.browser.schema,
    )
    extra_location = spark.createDataFrame(
        [
            (f"ffffffff-0000-4000-8000-{i:012d}", "https://shop.example/home", "/home", "", "", "", "", "", "",
             spike_hour + dt.timedelta(days=6))
            for i in range(300)
        ],
        stores.location.schema,
    )
    spiked = EventStores(
        stores.browser.unionByName(extra_browser), stores.location.unionByName(extra_location), stores.device, stores.geo
    )
    result = behaviour.hourly_traffic_anomalies(marts.MartInputs(spiked))
    row = result.where(F.col("dt_hour") == F.lit(spike_hour).cast("timestamp")).first()
    assert row["is_anomaly"] and row["views_score"] > behaviour.ANOMALY_Z
    flagged = result.where("is_anomaly").count()
    assert flagged < 0.1 * result.count()


def test_slightly_longer_sessions_are_not_automated(spark):
    # Made-up sessions: 70 of one view, 30 of two.
    views = [(i, i, i, "/home") for i in range(100)] + [(100 + i, i, i + 1, "/home") for i in range(30)]
    stores = stores_from(spark, views, [(i, str(i)) for i in range(100)])
    assert behaviour.automated_sessions(marts.MartInputs(stores)).where("is_automated").count() == 0


def test_one_wrong_date_adds_no_empty_years(spark):
    # Made-up views: one an hour for four weeks, and one ten years later.
    views = [(i, i, i * 60, "/home") for i in range(4 * 168)]
    stray = [(9999, 9999, 10 * 365 * 1440, "/home")]
    stores = stores_from(spark, views + stray, [(i, str(i)) for i in range(3)])
    result = behaviour.hourly_traffic_anomalies(marts.MartInputs(stores))
    assert result.count() < 6 * 168
    assert result.where("is_anomaly and views > 0").count() == 0


def test_propensity_of_four_days(spark):
    # Made-up sessions of four days, of which every third or none confirms.
    pages = [(2 * i, i, i * 90, "/product_a") for i in range(60)]
    confirmations = [(2 * i + 1, i, i * 90 + 5, "/confirmation") for i in range(0, 60, 3)]
    for views in (pages + confirmations, pages):
        scored = behaviour.purchase_propensity(marts.MartInputs(stores_from(spark, views, [(0, "0")])))
        rows = scored.collect()
        assert len(rows) == 60 and all(0 < r["propensity"] < 1 for r in rows)
        assert 0 < sum(r["in_training"] for r in rows) < 60


def test_propensity_beats_chance_on_held_out_sessions(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    inputs = marts.MartInputs(EventStores.from_folder(spark, table_folder("sf0.1")))
    scored = behaviour.purchase_propensity(inputs)
    held_out = scored.where(~F.col("in_training")).withColumn("confirmed", F.col("confirmed").cast("double"))
    assert held_out.count() > 100
    auc = BinaryClassificationEvaluator(rawPredictionCol="propensity", labelCol="confirmed").evaluate(held_out)
    assert auc > 0.6
    assert scored.where(F.col("propensity").isNull()).count() == 0
