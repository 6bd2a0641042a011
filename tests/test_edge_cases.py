"""Edge cases of the reports: ties, label collisions, odd paths, rounding, empty input, repeats.

The small clickstreams here are made up for the tests (see ``builders``).
"""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import stores_from
from clickmart.functions.columns import round_half_even
from clickmart.plans import marts
from clickmart.schemas import MART_SCHEMAS, store_schema
from clickmart.sources.tables import EventStores
from conftest import table_folder
from helpers import rows_of


def _confirmed_session(session: int, first_event: int, pages: list[str]) -> list[tuple]:
    rows = [(first_event + i, session, i, p) for i, p in enumerate(pages)]
    rows.append((first_event + len(pages), session, len(pages), "/confirmation"))
    return rows


def test_top_ten_tie_goes_to_the_smaller_path_in_both_reports(spark):
    # Twelve products: p01..p09 bought 3 times, p10 and p11 twice (tied for rank 10), p12 once.
    views, sessions, event = [], [], 1
    counts = {f"/product_p{i:02d}": (3 if i < 10 else 2 if i < 12 else 1) for i in range(1, 13)}
    session = 1
    for page, n in counts.items():
        for _ in range(n):
            views += _confirmed_session(session, event, [page])
            sessions.append((session, f"u{session}"))
            event += 10
            session += 1
    m = marts.MartInputs(stores_from(spark, views, sessions))
    top = [r["page_url_path"] for r in marts.top10_pages(m).collect()]
    assert len(top) == 10 and "/product_p10" in top and "/product_p11" not in top
    split = {r["page_url_path"] for r in marts.top10_pages_browser_device(m).collect()}
    assert split == set(top)


def test_label_collision_keeps_two_rows(spark):
    views = _confirmed_session(1, 1, ["/product_ab", "/product_a/product_b"])
    m = marts.MartInputs(stores_from(spark, views, [(1, "u1")]))
    rows = sorted((r["product"], r["purchase_cnt"]) for r in marts.products_per_hour(m).collect())
    assert rows == [("ab", 1), ("ab", 1)]


def test_odd_product_paths(spark):
    views = _confirmed_session(1, 1, ["/products", "/product_", "/Product_a"])
    m = marts.MartInputs(stores_from(spark, views, [(1, "u1")]))
    labels = sorted(r["product"] for r in marts.products_per_hour(m).collect())
    assert labels == ["", "/products"]
    funnel = marts.events_per_hour(m).first()
    assert funnel["product_page"] == 2 and funnel["confirm_page"] == 1


def test_share_rounding_ties(spark):
    df = spark.createDataFrame([(1, 16), (203, 400), (1, 3)], "a long, b long")
    got = [r[0] for r in df.select(round_half_even(F.col("a") / F.col("b"), 3)).collect()]
    assert got == [0.062, 0.507, 0.333]


def test_empty_visitor_id_is_one_visitor(spark):
    views = [(1, 1, 0, "/home", "google"), (2, 2, 1, "/home", "google"), (3, 3, 2, "/home", "mail")]
    m = marts.MartInputs(stores_from(spark, views, [(1, ""), (2, ""), (3, "u3")]))
    rows = {r["utm_source"]: (r["user_cnt"], r["user_total_cnt"], r["share"]) for r in marts.users_segment(m).collect()}
    assert rows == {"google": (1, 2, 0.5), "mail": (1, 2, 0.5)}


def test_empty_input_gives_empty_reports_with_their_layouts(spark):
    empty = EventStores(
        *(spark.createDataFrame([], store_schema(t)) for t in ("browser_events", "location_events", "device_events", "geo_events"))
    )
    m = marts.MartInputs(empty)
    for name, build in marts.MART_BUILDERS.items():
        df = build(m)
        expected = [c.strip().split(" ") for c in MART_SCHEMAS[name].split(",")]
        assert sorted(df.columns) == sorted(c[0] for c in expected)
        assert df.count() == 0


def test_repeated_rows_and_repartitioning_change_no_report(spark):
    stores = EventStores.from_folder(spark, table_folder("odd"))
    doubled = EventStores(
        *(stores.stored(t).unionByName(stores.stored(t)).repartition(7) for t in
          ("browser_events", "location_events", "device_events", "geo_events"))
    )
    for name, build in marts.MART_BUILDERS.items():
        assert rows_of(build(marts.MartInputs(doubled))) == rows_of(build(marts.MartInputs(stores))), name


def test_rounding_scales_first(spark):
    values = [a / b for b in range(1, 401) for a in range(0, b + 1)] + [2.675, -2.675, 1.0005, 1e17, -0.0004]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for digits in (2, 3):
        got = [r[0] for r in df.select(round_half_even("x", digits)).collect()]
        assert got == [round(v * 10**digits) / 10**digits for v in values]
    halves = spark.createDataFrame([(1 / 16, 3), (1 / 80, 3), (203 / 400, 3), (9 / 40, 2), (7 / 40, 2), (1 / 8, 2)], "x double, d int")
    rounded = F.when(F.col("d") == 3, round_half_even("x", 3)).otherwise(round_half_even("x", 2))
    assert [r[0] for r in halves.select(rounded).collect()] == [0.062, 0.012, 0.507, 0.22, 0.18, 0.12]
