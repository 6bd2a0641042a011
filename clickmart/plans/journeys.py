"""Visitor identity clusters and page-flow ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.operators.graph import connected_components, pagerank
from clickmart.plans.marts import MartInputs
from clickmart.schemas import ZERO_UUID

# Vertex ids carry their kind as a prefix; "custom" sorts before "domain", so the
# smallest id of a component is its smallest visitor id when it has one.
_KIND_PREFIX = {"custom": "0:", "domain": "1:"}


def visitor_identity_components(m: MartInputs, work: str) -> DataFrame:
    """Cluster visitor ids and cookie ids that occur together on a session's device row.

    Returns ``id_kind, id_value, cluster``: the cluster is the smallest visitor id
    of the component by code point, or its smallest cookie id if it has none.
    """
    device = m.stores.current("device_events", ["user_custom_id", "user_domain_id"])
    custom = F.when(F.col("user_custom_id") != "", F.concat(F.lit(_KIND_PREFIX["custom"]), "user_custom_id"))
    domain = F.when(F.col("user_domain_id") != ZERO_UUID, F.concat(F.lit(_KIND_PREFIX["domain"]), "user_domain_id"))
    ids = device.select(custom.alias("c"), domain.alias("d"))
    vertices = (
        ids.select(F.col("c").alias("id"))
        .unionByName(ids.select(F.col("d").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    edges = ids.where(F.col("c").isNotNull() & F.col("d").isNotNull()).select(
        F.col("c").alias("src"), F.col("d").alias("dst")
    )
    labels = connected_components(vertices, edges, work)
    kind = F.when(F.col("id").startswith(_KIND_PREFIX["custom"]), "custom").otherwise("domain")
    return labels.select(
        kind.alias("id_kind"),
        F.substring("id", 3, 1 << 30).alias("id_value"),
        F.substring("component", 3, 1 << 30).alias("cluster"),
    )


def page_transitions(m: MartInputs) -> DataFrame:
    """Counts of consecutive page pairs within sessions: ``src, dst, weight``.

    Views of a session are ordered by time, then event id.  To keep a very long
    session from landing in one task, the ordering runs per session and hour;
    the pairs that cross an hour boundary come from a second, tiny window over
    each session's per-hour first and last views.
    """
    views = m.views.select("click_id", "dt_hour", "event_timestamp", "event_id", "page_url_path")
    in_hour = Window.partitionBy("click_id", "dt_hour").orderBy("event_timestamp", "event_id")
    within = (
        views.withColumn("dst", F.lead("page_url_path").over(in_hour))
        .where(F.col("dst").isNotNull())
        .select(F.col("page_url_path").alias("src"), "dst")
    )
    ends = views.groupBy("click_id", "dt_hour").agg(
        F.min(F.struct("event_timestamp", "event_id", "page_url_path")).alias("first"),
        F.max(F.struct("event_timestamp", "event_id", "page_url_path")).alias("last"),
    )
    by_hour = Window.partitionBy("click_id").orderBy("dt_hour")
    across = (
        ends.withColumn("next_first", F.lead("first").over(by_hour))
        .where(F.col("next_first").isNotNull())
        .select(F.col("last.page_url_path").alias("src"), F.col("next_first.page_url_path").alias("dst"))
    )
    return within.unionByName(across).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def page_transition_rank(m: MartInputs, work: str) -> DataFrame:
    """PageRank (damping 0.85) of pages over the session transition graph."""
    vertices = m.views.select(F.col("page_url_path").alias("id")).distinct()
    ranks = pagerank(vertices, page_transitions(m), work)
    return ranks.select(F.col("id").alias("page_url_path"), "rank")
