"""Graph jobs against brute force; estimates against exact values and their bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmart.operators.graph import connected_components, pagerank
from clickmart.plans import approximate, journeys, marts
from clickmart.sources.tables import EventStores
from conftest import table_folder


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_on_a_long_chain_and_isolated_vertices(spark, scratch):
    nodes = [f"n{i:03d}" for i in range(40)] + ["lone"]
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(0, 39) if i != 19]
    v = spark.createDataFrame([(n,) for n in nodes], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r["id"]: r["component"] for r in connected_components(v, e, scratch).collect()}
    assert got == _union_find(nodes, edges)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, scratch, folder_name):
    folder = table_folder(folder_name)
    inputs = marts.MartInputs(EventStores.from_folder(spark, folder))
    got = {(r["id_kind"], r["id_value"]): r["cluster"] for r in journeys.visitor_identity_components(inputs, scratch).collect()}
    device = inputs.stores.current("device_events", ["user_custom_id", "user_domain_id"]).collect()
    zero = "00000000-0000-0000-0000-000000000000"
    nodes, edges = set(), []
    for r in device:
        c = ("0", r["user_custom_id"]) if r["user_custom_id"] != "" else None
        d = ("1", r["user_domain_id"]) if r["user_domain_id"] != zero else None
        for x in (c, d):
            if x:
                nodes.add(x)
        if c and d:
            edges.append((c, d))
    comp = _union_find(sorted(nodes), edges)
    expected = {("custom" if k == "0" else "domain", v): root[1] for (k, v), root in comp.items()}
    assert got == expected


def _pagerank_brute(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[idx[s], idx[t]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        new = (1 - d) / n + d * (flow + dangling / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    return {nodes[i]: r[i] for i in range(n)}


def test_page_transition_rank_matches_power_iteration(spark, scratch):
    inputs = marts.MartInputs(EventStores.from_folder(spark, table_folder("sf0.001")))
    views = inputs.views.collect()
    sessions = {}
    for v in views:
        sessions.setdefault(v["click_id"], []).append((v["event_timestamp"], v["event_id"], v["page_url_path"]))
    counts = {}
    for seq in sessions.values():
        seq.sort()
        for a, b in zip(seq, seq[1:]):
            counts[(a[2], b[2])] = counts.get((a[2], b[2]), 0) + 1
    transitions = {(r["src"], r["dst"]): r["weight"] for r in journeys.page_transitions(inputs).collect()}
    assert transitions == counts
    nodes = sorted({v["page_url_path"] for v in views})
    expected = _pagerank_brute(nodes, [(s, t, x) for (s, t), x in counts.items()])
    got = {r["page_url_path"]: r["rank"] for r in journeys.page_transition_rank(inputs, scratch).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for page, rank in expected.items():
        assert got[page] == pytest.approx(rank, abs=1e-9)


def test_pagerank_with_dangling_vertex(spark, scratch):
    v = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    e = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("a", "c", 2.0)], "src string, dst string, weight double")
    got = {r["id"]: r["rank"] for r in pagerank(v, e, scratch).collect()}
    expected = _pagerank_brute(["a", "b", "c"], [("a", "b", 1.0), ("b", "a", 1.0), ("a", "c", 2.0)])
    for k in expected:
        assert got[k] == pytest.approx(expected[k], abs=1e-10)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_estimates_within_bounds(spark, folder_name):
    inputs = marts.MartInputs(EventStores.from_folder(spark, table_folder(folder_name)))
    exact = {r["utm_source"]: r for r in marts.users_segment(inputs).collect()}
    est = {r["utm_source"]: r for r in approximate.visitors_per_source(inputs).collect()}
    assert set(est) == set(exact)
    for k, r in est.items():
        assert r["user_cnt_est"] > 0 and abs(r["user_cnt_est"] - exact[k]["user_cnt"]) <= 0.05 * exact[k]["user_cnt"]
        assert abs(r["total_est"] - exact[k]["user_total_cnt"]) <= 0.05 * exact[k]["user_total_cnt"]

    from clickmart.plans import analytics

    hourly = {r["dt_hour"]: r for r in analytics.hourly_active_visitors(inputs).collect()}
    hourly_est = {r["dt_hour"]: r for r in approximate.hourly_visitors(inputs).collect()}
    assert set(hourly) == set(hourly_est)
    for h, r in hourly_est.items():
        assert abs(r["visitors_est"] - hourly[h]["visitors"]) <= 0.05 * hourly[h]["visitors"]
        assert abs(r["sessions_est"] - hourly[h]["sessions"]) <= 0.05 * hourly[h]["sessions"]

    pages = {r["page_url_path"]: r["user_buy_cnt"] for r in marts.page_purchases(inputs).collect()}
    total = sum(pages.values())
    heavy = {r["page_url_path"]: r["purchase_est"] for r in approximate.top_products(inputs).collect()}
    for page, value in pages.items():
        if value >= 0.01 * total:
            assert page in heavy
        if value < 0.005 * total:
            assert page not in heavy
    for page, value in heavy.items():
        assert abs(value - pages[page]) <= 0.002 * total


def test_quantiles_are_values_with_rank_within_bound(spark):
    inputs = marts.MartInputs(EventStores.from_folder(spark, table_folder("odd")))
    per_session = inputs.views.groupBy("click_id").agg(
        F.count(F.lit(1)).alias("views"),
        (F.unix_seconds(F.max("event_timestamp")) - F.unix_seconds(F.min("event_timestamp"))).alias("duration_s"),
    ).collect()
    n = len(per_session)
    for r in approximate.session_length_quantiles(inputs).collect():
        for col, got in (("views", r["views_q"]), ("duration_s", r["duration_q"])):
            values = sorted(x[col] for x in per_session)
            assert got in values
            lo = sum(1 for x in values if x < got)
            hi = sum(1 for x in values if x <= got)
            target = r["q"] * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
