"""Current state of an accumulated store: the newest row of every key.

A store keeps every version ever delivered.  The current row of a key is the
one with the latest ``insert_time``; when one load delivered several rows for a
key, the greatest row by the remaining columns, compared left to right in table
order, wins.  That makes the choice deterministic and independent of file or
partition order.

The choice is one ``max`` over a struct per key.  Spark plans it as a partial
aggregate before the shuffle and a final one after, so repeated versions of a
key are collapsed on the map side and only one row per key and task crosses the
network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import with_defaults
from clickmart.schemas import KEYS, business_columns


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep one row per ``key``: the greatest by ``order`` (then nothing else).

    ``order`` must name every non-key column that should be kept; the result has
    ``key`` followed by ``order`` columns.
    """
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col("_best." + c).alias(c) for c in order])


def current_rows(stored: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Current rows of a store, after null values are replaced by defaults.

    ``columns`` optionally restricts the output to a subset of the store's
    columns; the result equals a projection of the full current rows.  The
    leading fields of the greatest row are the greatest leading fields, so
    columns after the last wanted one decide nothing and are not read.
    """
    key = KEYS[table]
    business = business_columns(table)
    order = ["insert_time"] + [c for c in business if c != key]
    wanted = columns or (business + ["insert_time"])
    deciding = order[: max((order.index(c) + 1 for c in wanted if c != key), default=0)]
    rows = with_defaults(stored.select(key, *deciding), table)
    if not deciding:
        return rows.distinct()
    return latest_per_key(rows, key, deciding).select(*wanted)
