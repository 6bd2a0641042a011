"""The nine reports and the one-purchase-per-visitor rule on the hand-checked micro clickstream."""

from __future__ import annotations

import pytest

from clickmart.plans import analytics, marts
from golden import EXPECTED, golden_stores
from helpers import normalise


def _rows(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def _expected(name):
    return sorted((tuple(normalise(v) for v in r) for r in EXPECTED[name]), key=repr)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(spark, name):
    inputs = marts.MartInputs(golden_stores(spark))
    assert _rows(getattr(marts, name)(inputs)) == _expected(name)


def test_one_purchase_per_visitor_and_page(spark):
    inputs = marts.MartInputs(golden_stores(spark))
    pairs = sorted((r["page_url_path"], r["user_custom_id"]) for r in analytics.unique_purchases(inputs).collect())
    # u1 bought /product_a (sessions c1 and c3) and /product_b; u2 bought /product_a.
    assert pairs == [("/product_a", "u1"), ("/product_a", "u2"), ("/product_b", "u1")]


def test_replaced_confirmation_removes_purchase(spark):
    inputs = marts.MartInputs(golden_stores(spark))
    sessions = {r["click_id"] for r in inputs.facts.select("click_id").collect()}
    assert "00000000-0000-4000-9000-000000000006" not in sessions
