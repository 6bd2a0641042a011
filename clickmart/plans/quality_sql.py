"""Plain SQL statements of the data-quality reports, for DuckDB (see :mod:`marts_sql`)."""

from __future__ import annotations

from clickmart.plans.marts_sql import _SQL_DEFAULTS
from clickmart.schemas import COLUMNS, EVENT_TABLES, KEYS

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  (SELECT count(DISTINCT {KEYS[t]}) + max(CASE WHEN {KEYS[t]} IS NULL THEN 1 ELSE 0 END) FROM {t}) AS keys,
  (SELECT count(*) FROM (SELECT {KEYS[t]} FROM {t} GROUP BY {KEYS[t]} HAVING count(*) > 1)) AS repeated_keys,
  (SELECT count(*) FROM {t} WHERE {KEYS[t]} IS NULL) AS null_keys"""
    for t in EVENT_TABLES
)


def _quality_rows(table: str) -> str:
    cols = [(n, k) for n, k in COLUMNS[table]] + [("insert_time", "time")]
    return "\nUNION ALL\n".join(
        f"""SELECT '{table}' AS table_name, '{n}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {n} IS NULL) AS nulls,
  {"count(*) FILTER (WHERE " + n + " = '')" if k in ("text", "uuid") else "0"} AS empty FROM {table}"""
        for n, k in cols
    )


COLUMN_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(_quality_rows(t) for t in EVENT_TABLES)

LATE_ARRIVALS_REPORT_SQL = """WITH loads AS (
  SELECT insert_time, lag(insert_time) OVER (ORDER BY insert_time) AS prev_load
  FROM (SELECT DISTINCT insert_time FROM browser_events)),
firsts AS (SELECT event_id, min(insert_time) AS first_load FROM browser_events
           WHERE event_id IS NOT NULL GROUP BY event_id)
SELECT b.insert_time, count(*) AS rows,
  count(*) FILTER (WHERE f.first_load = b.insert_time) AS first_arrivals,
  count(*) FILTER (WHERE f.first_load = b.insert_time AND b.event_timestamp < l.prev_load) AS late_rows
FROM browser_events b JOIN loads l ON l.insert_time = b.insert_time
LEFT JOIN firsts f ON f.event_id = b.event_id
GROUP BY b.insert_time"""

_LOC = COLUMNS["location_events"]
_LOC_FILLED = ", ".join(f"coalesce({n}, {_SQL_DEFAULTS[k]}) AS {n}" for n, k in _LOC)
_LOC_REST = [n for n, _ in _LOC if n != "event_id"]
KEY_CHANGE_AUDIT_SQL = (
    f"""WITH filled AS (SELECT {_LOC_FILLED}, insert_time FROM location_events),
winners AS (SELECT * FROM filled QUALIFY row_number() OVER (
  PARTITION BY event_id, insert_time ORDER BY {", ".join(c + " DESC" for c in _LOC_REST)}) = 1),
firsts AS (SELECT * FROM winners QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY insert_time) = 1),
lasts AS (SELECT * FROM winners QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY insert_time DESC) = 1)
"""
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE f.{c} <> l.{c}) AS changed_keys "
        "FROM firsts f JOIN lasts l ON l.event_id = f.event_id"
        for c in _LOC_REST
    )
)

_DEV = COLUMNS["device_events"]
_DEV_FILLED = ", ".join(f"coalesce({n}, {_SQL_DEFAULTS[k]}) AS {n}" for n, k in _DEV)
_DEV_REST = [n for n, _ in _DEV if n != "click_id"]
_DEV_ROW = "row(" + ", ".join(_DEV_REST) + ")"
VALIDITY_HISTORY_SQL = f"""WITH filled AS (SELECT {_DEV_FILLED}, insert_time FROM device_events),
winners AS (SELECT * FROM filled QUALIFY row_number() OVER (
  PARTITION BY click_id, insert_time ORDER BY {", ".join(c + " DESC" for c in _DEV_REST)}) = 1),
flagged AS (SELECT *, CASE WHEN lag({_DEV_ROW}) OVER (PARTITION BY click_id ORDER BY insert_time)
                             IS NOT DISTINCT FROM {_DEV_ROW} THEN 0 ELSE 1 END AS new_version FROM winners),
numbered AS (SELECT *, sum(new_version) OVER (PARTITION BY click_id ORDER BY insert_time) AS version FROM flagged),
versions AS (SELECT click_id, version, min(insert_time) AS first_load,
                    {", ".join(f"any_value({c}) AS {c}" for c in _DEV_REST)}
             FROM numbered GROUP BY click_id, version)
SELECT click_id, {", ".join(_DEV_REST)},
  CAST(first_load AT TIME ZONE 'UTC' AS DATE) AS dt_from,
  coalesce(lead(CAST(first_load AT TIME ZONE 'UTC' AS DATE)) OVER (PARTITION BY click_id ORDER BY version),
           DATE '2077-01-01') AS dt_to,
  CASE WHEN lead(version) OVER (PARTITION BY click_id ORDER BY version) IS NULL THEN 1 ELSE 0 END AS is_active
FROM versions"""
