"""Plan checks: report jobs run without Python workers and read no more than they need."""

from __future__ import annotations

import contextlib
import io

import pytest

from clickmart import queries as q
from conftest import table_folder

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = [
    q.current_browser_events,
    q.page_views,
    q.purchase_attribution,
    q.events_per_hour,
    q.products_per_hour,
    q.top10_pages,
    q.buys_by_source,
    q.users_segment,
    q.events_per_hour_browser_device,
    q.products_per_hour_browser_device,
    q.top10_pages_browser_device,
    q.buyer_profile,
    q.lead_ratio,
    q.session_summary,
    q.top_products_per_day,
    q.late_arrivals_report,
    q.validity_history,
    q.archive_routes,
    q.approx_visitors_per_source,
    q.approx_session_length_quantiles,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_report_plans(spark, job):
    plan = _plan(job(spark, table_folder("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def _read_schemas(plan: str) -> list[str]:
    return [line.split("ReadSchema:")[1].strip() for line in plan.splitlines() if "ReadSchema:" in line]


def test_scans_read_only_needed_columns(spark):
    routes = _read_schemas(_plan(q.archive_routes(spark, table_folder("sf0.001"))))
    assert routes and all(schema == "struct<archive_path:string>" for schema in routes)
    late = _read_schemas(_plan(q.late_arrivals_report(spark, table_folder("sf0.001"))))
    assert late and all("browser_user_agent" not in schema and "insert_time" in schema for schema in late)


def test_group_limit_bounds_the_early_page_window(spark):
    from clickmart.plans import behaviour, marts
    from clickmart.sources.tables import EventStores

    df = behaviour.propensity_features(marts.MartInputs(EventStores.from_folder(spark, table_folder("sf0.001"))))
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan
