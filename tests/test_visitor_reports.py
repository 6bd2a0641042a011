"""Order of steps, ties, heavy buyers and restated totals, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from builders import BASE, LOAD, stores_from
from clickmart.plans import restatements, visitors
from clickmart.plans.marts import MartInputs
from clickmart.sources.tables import EventStores
from pyspark.sql import functions as F

STEPS = {"p": "/product_a", "c": "/cart", "y": "/payment", "f": "/confirmation", "h": "/home"}


def test_steps_count_only_in_order(spark):
    # (steps with the minute of each, steps reached); a letter is one page, equal minutes are equal times.
    cases = [
        ("p0 c1 y2 f3", 4), ("f0 y0 c0 p0", 4), ("c0 p1 y2 f3", 1), ("p0 c1 f2 y3", 3), ("p0 c1 f2 y3 f4", 4),
        ("p0 c70 y140 f210", 4), ("p0 y70 c140 f210", 2), ("h0", 0), ("c0 y1 f2", 0), ("p0 f1 y2 c3 p4 y5 f6", 4), ("p0 h30 c4000", 2),
    ]
    views = [
        (100 * session + n, session, int(step[1:]), STEPS[step[0]])
        for session, (steps, _) in enumerate(cases, start=1)
        for n, step in enumerate(steps.split())
    ]
    found = visitors.session_step_reach(MartInputs(stores_from(spark, views, [(1, "v")]))).collect()
    assert len(found) == 1 and found[0]["day"] == BASE.date() and found[0]["sessions"] == len(cases)
    reached = [found[0][f"reached_{step}"] for step in visitors.STEPS]
    assert reached == [sum(steps > n for _, steps in cases) for n in range(4)]


def test_first_view_of_equal_times_is_that_of_the_smallest_event(spark):
    views = [(2, 1, 0, "/home", "mail"), (1, 2, 0, "/home", "search"), (3, 2, 5, "/product_a", "x"), (4, 2, 9, "/confirmation", "x"), (5, 3, 9, "/home")]
    stores = stores_from(spark, views, [(1, "v"), (2, "v"), (3, "v"), (4, "")])
    (row,) = visitors.first_purchase_journey(MartInputs(stores)).collect()
    assert (row["first_source"], row["sessions"]) == ("search", 3)
    assert row["first_purchase"].replace(tzinfo=None) == (BASE + dt.timedelta(minutes=9)).replace(tzinfo=None)


def test_one_visitor_with_very_many_pages(spark):
    pages = 300
    views = [(n, 1, n % 50, f"/product_{n:04d}") for n in range(pages)] + [(pages, 1, 60, "/confirmation"), (pages + 1, 1, 60, "/confirmation")]
    views += [(1000, 2, 0, "/product_0007"), (1001, 2, 0, "/product_0299"), (1002, 2, 1, "/confirmation"), (1003, 3, 0, "/product_0001"), (1004, 3, 0, "/confirmation")]
    inputs = MartInputs(stores_from(spark, views, [(1, "heavy"), (2, "light"), (3, "")]))
    found = {(r["page_url_path"], r["rank"]): (r["also_bought"], r["buyers"], r["share"]) for r in visitors.also_bought_products(inputs).collect()}
    assert len(found) == 10 * pages
    assert found["/product_0007", 1] == ("/product_0299", 2, 1.0) and found["/product_0007", 2] == ("/product_0000", 1, 0.5)
    assert found["/product_0001", 10] == ("/product_0010", 1, 1.0)


def test_restated_totals(spark):
    views = [(1, 1, 0, "/product_a"), (2, 1, 1, "/product_b"), (3, 1, 2, "/confirmation")]
    first = stores_from(spark, views, [(1, "v")])
    week = dt.timedelta(days=7)
    day = BASE.date()

    def later(stores: EventStores, loads: int) -> tuple:
        return tuple(stores.stored(t).withColumn("insert_time", F.lit(LOAD + loads * week)) for t in ("browser_events", "location_events"))

    def totals(*loads) -> list[tuple]:
        browser, location = first.browser, first.location
        for b, l in loads:
            browser, location = browser.unionByName(b), location.unionByName(l)
        stores = EventStores(browser, location, first.device, first.geo)
        rows = restatements.purchase_restatements(stores).orderBy("load_day", "day").collect()
        return [((r["load_day"] - LOAD.date()).days // 7, r["day"], r["purchases_before"], r["purchases_after"]) for r in rows]

    assert totals() == [(0, day, 0, 2)]
    assert totals(later(first, 1), later(first, 2)) == [(0, day, 0, 2)]  # unchanged copies
    moved = later(stores_from(spark, [(1, 1, 1440, "/product_a")], []), 1)  # a corrected time
    undone = later(stores_from(spark, [(3, 1, 2, "/cart")], []), 2)  # it was no confirmation after all
    again = later(stores_from(spark, [(4, 1, 3, "/confirmation"), (5, 1, 3, "/confirmation")], []), 3)
    next_day = day + dt.timedelta(days=1)
    assert totals(moved, undone, again) == [
        (0, day, 0, 2), (1, day, 2, 1), (1, next_day, 0, 1), (2, day, 1, 0), (2, next_day, 1, 0), (3, day, 0, 2), (3, next_day, 0, 2)
    ]
    only_page = (moved[0].where("false"), later(stores_from(spark, [(2, 1, 1, "/home")], []), 1)[1])
    assert totals(only_page) == [(0, day, 0, 2), (1, day, 2, 1)]


def test_visitors_come_back_in_later_weeks(spark):
    day = 1440
    views = [(1, 1, 0, "/home"), (2, 1, 5, "/cart"), (3, 2, 7 * day, "/home"), (4, 3, 21 * day, "/home"), (5, 4, 7 * day, "/home"), (6, 5, 0, "/home")]
    stores = stores_from(spark, views, [(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, "")])
    found = sorted(tuple(r) for r in visitors.weekly_visitor_retention(MartInputs(stores)).collect())
    monday = dt.date(2024, 1, 1)
    assert found == [(monday, 0, 1, 1.0), (monday, 1, 1, 1.0), (monday, 3, 1, 1.0), (monday + dt.timedelta(days=7), 0, 1, 1.0)]
