"""Run clickmart jobs from a shell.

    python -m clickmart report rep1_events_per_hour --tables <folder> [--out <folder>]
    python -m clickmart refresh --warehouse <folder> [--tables <folder>]
    python -m clickmart load (--archives <root> | --lines <parquet>) --warehouse <folder>
    python -m clickmart expand --archives <root> --out <folder>

``report`` runs one job of :mod:`clickmart.queries` over a table folder and
writes it as Parquet (or shows it); ``refresh`` recomputes and publishes the
nine reporting tables from the warehouse stores (``--tables`` starts them from a
table folder and is refused once they exist); ``load`` types a landing snapshot,
given as zip archives or as expanded lines, promotes it into the stores and
refreshes the reporting tables; ``expand`` turns a folder tree of zip archives
into landing lines.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect

from pyspark.sql import SparkSession

from clickmart import queries
from clickmart.plans import pipeline
from clickmart.schemas import EVENT_TABLES
from clickmart.sources.archives import expand_archives

JOBS = {
    name: fn
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == queries.__name__
}
ALIASES = {
    "rep1_events_per_hour": "events_per_hour",
    "rep2_products_per_hour": "products_per_hour",
    "rep3_top10_pages_buy": "top10_pages",
    "rep4_buys_source": "buys_by_source",
    "rep5_users_segment": "users_segment",
    "rep6_1_events_per_our_browsers": "events_per_hour_browser_device",
    "rep2_products_per_hour_browsers": "products_per_hour_browser_device",
    "rep3_top10_pages_buy_browser": "top10_pages_browser_device",
    "rep6_4_profile": "buyer_profile",
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickmart")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="run one job over a table folder")
    report.add_argument("job", choices=sorted(set(JOBS) | set(ALIASES)))
    report.add_argument("--tables", required=True)
    report.add_argument("--out")
    refresh = sub.add_parser("refresh", help="publish the nine reporting tables")
    refresh.add_argument("--tables", help="table folder that new stores start from")
    refresh.add_argument("--warehouse", required=True)
    load = sub.add_parser("load", help="load, promote and refresh one landing snapshot")
    snapshot = load.add_mutually_exclusive_group(required=True)
    snapshot.add_argument("--archives", help="folder tree of zip archives")
    snapshot.add_argument("--lines", help="landing lines that expand wrote")
    load.add_argument("--warehouse", required=True)
    load.add_argument("--load-time", type=_dt.datetime.fromisoformat, help="with offset; default: 07:00 UTC of the landing date")
    expand = sub.add_parser("expand", help="zip archives to landing lines")
    expand.add_argument("--archives", required=True)
    expand.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"clickmart-{args.command}").getOrCreate()
    if args.command == "report":
        df = JOBS[ALIASES.get(args.job, args.job)](spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)
    elif args.command == "refresh":
        wh = pipeline.Warehouse(spark, args.warehouse)
        started = any(wh.store(t).exists() for t in EVENT_TABLES)
        if started == bool(args.tables):
            parser.error("the warehouse has stores already: leave out --tables" if started else "new stores need --tables")
        if not started:
            wh.attach_stores(args.tables)
        pipeline.refresh_marts(wh, wh.stores()).show(truncate=False)
    elif args.command == "load":
        wh = pipeline.Warehouse(spark, args.warehouse)
        if args.archives:
            marts = pipeline.run_archives(wh, args.archives, args.load_time)
        else:
            marts = pipeline.run_snapshot(wh, spark.read.parquet(args.lines), args.load_time)
        marts.show(truncate=False)
    else:
        expand_archives(spark, args.archives).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
