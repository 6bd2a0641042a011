"""The join that spreads hot keys equals the plain join, with hot and cold keys present."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickmart.operators.attribution import purchase_attribution
from clickmart.operators.skew import hot_keys, spread_join
from helpers import rows_of


@pytest.fixture()
def big(spark):
    # Made-up rows: key "hot" holds most of them; "gone" has no lookup row.
    rows = [("hot", i) for i in range(500)] + [(f"k{i % 40}", i) for i in range(200)] + [("gone", 1), (None, 2)]
    return spark.createDataFrame(rows, "k string, v long")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_equals_plain_join(spark, big, how):
    lookup = spark.createDataFrame([("hot", 3)] + [(f"k{i}", i) for i in range(40)], "k string, w long")
    sizes = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    assert [r["k"] for r in hot_keys(sizes, "k", "n", 0.1).collect()] == ["hot"]
    for share in (0.1, 0.001, 1.0):
        hot = hot_keys(sizes, "k", "n", share)
        assert rows_of(spread_join(big, lookup, "k", hot, ["v"], how)) == rows_of(big.join(lookup, "k", how))


def test_no_task_gets_a_hot_session_alone(spark):
    paths = [(i, "bot", "/product_a") for i in range(5000)] + [(5000, "bot", "/confirmation")]
    views = spark.createDataFrame(paths, "event_id long, click_id string, page_url_path string").withColumns(
        {"dt_hour": F.lit(1), "event_timestamp": F.lit(1), "browser_name": F.lit("x"), "utm_source": F.lit(""), "utm_campaign": F.lit("")}
    )
    adaptive = spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dealt = purchase_attribution(views).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive[0])
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", adaptive[1])
    assert sum(r["count"] for r in dealt) == 5000 and max(r["count"] for r in dealt) < 2500
