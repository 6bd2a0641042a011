"""Plain SQL statements of the landing rules, for DuckDB over ``landing_lines``.

They restate archive routing, bad-line detection and the per-member load
report with DuckDB's own JSON functions, as an independent check of
:mod:`clickmart.sources.landing`.
"""

from __future__ import annotations

from clickmart.plans.marts_sql import MART_SQL, _current_cte
from clickmart.schemas import COLUMNS, EVENT_TABLES, KEYS

_UUID = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
_TABLES = ", ".join(f"'{t}'" for t in EVENT_TABLES)

_ROUTED = f"""routed AS (
  SELECT *, CASE WHEN regexp_extract(archive_path, '[^/]*$') LIKE '%.jsonl.zip'
                  AND left(regexp_extract(archive_path, '[^/]*$'), length(regexp_extract(archive_path, '[^/]*$')) - 10)
                      IN ({_TABLES})
                 THEN left(regexp_extract(archive_path, '[^/]*$'), length(regexp_extract(archive_path, '[^/]*$')) - 10)
            END AS target_table
  FROM landing_lines WHERE archive_path LIKE '%.zip')"""

ARCHIVE_ROUTES_SQL = f"""WITH {_ROUTED}
SELECT DISTINCT archive_path, target_table, CASE WHEN target_table IS NULL THEN 'unknown_table' ELSE 'routed' END AS status
FROM routed
UNION ALL
SELECT DISTINCT archive_path, NULL, 'ignored' FROM landing_lines WHERE archive_path NOT LIKE '%.zip'"""


def _present(col: str) -> str:
    return f"(json_type(line, '$.{col}') IS NOT NULL AND json_type(line, '$.{col}') <> 'NULL')"


def _reason(table: str) -> str:
    uuid_bad = " OR ".join(
        f"({_present(n)} AND NOT regexp_matches(line ->> '$.{n}', '{_UUID}'))" for n, k in COLUMNS[table] if k == "uuid"
    ) or "false"
    time_bad = " OR ".join(
        f"({_present(n)} AND (NOT regexp_matches(line ->> '$.{n}', '{_TIME}') OR "
        f"try_strptime(replace(left(line ->> '$.{n}', 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NULL))"
        for n, k in COLUMNS[table]
        if k == "time"
    ) or "false"
    type_bad = " OR ".join(
        f"({_present(n)} AND json_type(line, '$.{n}') <> 'BOOLEAN')" for n, k in COLUMNS[table] if k == "bool"
    ) or "false"
    return f"""CASE WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'not_json'
     WHEN {uuid_bad} THEN 'bad_uuid' WHEN {time_bad} THEN 'bad_time' WHEN {type_bad} THEN 'bad_type' END"""


_CHECKED = (
    "checked AS ("
    + "\nUNION ALL\n".join(
        f"SELECT archive_path, member_name, line_no, target_table, {_reason(t)} AS reason FROM routed "
        f"WHERE target_table = '{t}' AND NOT regexp_matches(line, '^\\s*$')"
        for t in EVENT_TABLES
    )
    + ")"
)

PARSE_ERRORS_SQL = f"""WITH {_ROUTED},
{_CHECKED}
SELECT * FROM checked WHERE reason IS NOT NULL"""

LOAD_REPORT_SQL = f"""WITH {_ROUTED},
{_CHECKED},
bad AS (SELECT archive_path, member_name, count(*) AS bad_lines FROM checked WHERE reason IS NOT NULL GROUP BY 1, 2),
members AS (SELECT archive_path, member_name, any_value(target_table) AS target_table,
                   count(*) FILTER (WHERE NOT regexp_matches(line, '^\\s*$')) AS lines
            FROM routed GROUP BY 1, 2)
SELECT m.archive_path, m.member_name, m.target_table, m.lines, coalesce(b.bad_lines, 0) AS bad_lines,
  CASE WHEN m.target_table IS NULL THEN 'rejected_unknown_table'
       WHEN coalesce(b.bad_lines, 0) > 0 THEN 'rejected_bad_line' ELSE 'loaded' END AS status
FROM members m LEFT JOIN bad b USING (archive_path, member_name)"""


def _typed_value(name: str, kind: str) -> str:
    value = f"line ->> '$.{name}'"
    if kind == "uuid":
        return f"coalesce(lower({value}), '00000000-0000-0000-0000-000000000000') AS {name}"
    if kind == "time":
        parsed = f"CAST(try_strptime(replace(left({value}, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)"
        return f"coalesce(timezone('UTC', {parsed}), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS {name}"
    if kind == "bool":
        return f"coalesce(CAST(json_extract(line, '$.{name}') AS BOOLEAN), false) AS {name}"
    return f"coalesce({value}, '') AS {name}"


_ACCEPTED_LINES = f"""WITH {_ROUTED},
{_CHECKED},
rejected AS (SELECT DISTINCT archive_path, member_name FROM checked WHERE reason IS NOT NULL),
accepted AS (
  SELECT r.* FROM routed r
  WHERE r.target_table IS NOT NULL AND NOT regexp_matches(r.line, '^\\s*$')
    AND NOT EXISTS (SELECT 1 FROM rejected x WHERE x.archive_path = r.archive_path AND x.member_name = r.member_name))
"""


def accepted_rows_sql(table: str) -> str:
    """Typed RAW rows of ``table`` from the accepted lines of the landing snapshot."""
    cols = ", ".join(_typed_value(n, k) for n, k in COLUMNS[table])
    return _ACCEPTED_LINES + f"SELECT {cols} FROM accepted WHERE target_table = '{table}'"


LOAD_BROWSER_EVENTS_SQL = accepted_rows_sql("browser_events")
LOAD_LOCATION_EVENTS_SQL = accepted_rows_sql("location_events")
LOAD_DEVICE_EVENTS_SQL = accepted_rows_sql("device_events")
LOAD_GEO_EVENTS_SQL = accepted_rows_sql("geo_events")

_PER_TABLE = "tables AS (SELECT unnest([" + _TABLES + "]) AS table_name)"

# Rows each store is created with, and accepted rows per table of the ingest stream.
BOOTSTRAP_ROWS_SQL = (
    _ACCEPTED_LINES
    + f""", {_PER_TABLE}
SELECT t.table_name, count(a.line) AS rows FROM tables t LEFT JOIN accepted a ON a.target_table = t.table_name
GROUP BY t.table_name"""
)

INGEST_SUMMARY_SQL = (
    _ACCEPTED_LINES
    + f""", {_PER_TABLE},
rejected_members AS (SELECT DISTINCT c.archive_path, c.member_name, c.target_table FROM checked c WHERE c.reason IS NOT NULL)
SELECT t.table_name AS target_table,
  (SELECT count(*) FROM accepted a WHERE a.target_table = t.table_name) AS rows,
  (SELECT count(*) FROM rejected_members m WHERE m.target_table = t.table_name) AS rejected_members
FROM tables t"""
)


# Load time of the snapshot: 07:00 UTC on the latest date named in its archive paths.
_LOAD_TIME = (
    "(SELECT timezone('UTC', CAST(CAST(max(regexp_extract(archive_path, '(\\d{4}-\\d{2}-\\d{2})', 1)) AS DATE) "
    "AS TIMESTAMP) + INTERVAL 7 HOUR) FROM landing_lines)"
)


def _stamped(table: str) -> str:
    cols = ", ".join(_typed_value(n, k) for n, k in COLUMNS[table])
    return f"SELECT {cols}, {_LOAD_TIME} AS insert_time FROM accepted WHERE target_table = '{table}'"


def promoted_current_sql(table: str) -> str:
    """Current rows of a store after the snapshot's rows, stamped with its load time, are appended."""
    names = ", ".join([n for n, _ in COLUMNS[table]] + ["insert_time"])
    return (
        _ACCEPTED_LINES
        + f""", combined AS (SELECT {names} FROM {table} UNION ALL {_stamped(table)}),
{_current_cte(table, "cur", source="combined")}
SELECT * FROM cur"""
    )


PROMOTE_BROWSER_EVENTS_SQL = promoted_current_sql("browser_events")
PROMOTE_LOCATION_EVENTS_SQL = promoted_current_sql("location_events")
PROMOTE_DEVICE_EVENTS_SQL = promoted_current_sql("device_events")
PROMOTE_GEO_EVENTS_SQL = promoted_current_sql("geo_events")

# Rows of each compacted store: its distinct keys after defaults.
COMPACTED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(DISTINCT coalesce({KEYS[t]}, '00000000-0000-0000-0000-000000000000')) AS rows "
    f"FROM {t}"
    for t in EVENT_TABLES
)

# Rows appended by the promotion stream and distinct keys of the stores afterwards.
STREAM_PROMOTION_SQL = (
    _ACCEPTED_LINES
    + ",\n"
    + ",\n".join(
        f"""keys_{t} AS (
  SELECT coalesce({KEYS[t]}, '00000000-0000-0000-0000-000000000000') AS k FROM {t}
  UNION SELECT coalesce(lower(line ->> '$.{KEYS[t]}'), '00000000-0000-0000-0000-000000000000')
  FROM accepted WHERE target_table = '{t}')"""
        for t in EVENT_TABLES
    )
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM accepted WHERE target_table = '{t}') AS appended_rows, "
        f"(SELECT count(*) FROM keys_{t}) AS current_rows"
        for t in EVENT_TABLES
    )
)


def _over_promoted_stores(sql: str) -> str:
    """``sql`` (a statement over the four stores) run over the stores after the snapshot's promotion."""
    combined = ",\n".join(
        f"combined_{t} AS (SELECT {', '.join([n for n, _ in COLUMNS[t]] + ['insert_time'])} FROM {t} "
        f"UNION ALL {_stamped(t)})"
        for t in EVENT_TABLES
    )
    body = sql[len("WITH "):]
    for t in EVENT_TABLES:
        body = body.replace(f"insert_time FROM {t})", f"insert_time FROM combined_{t})")
    return _ACCEPTED_LINES.rstrip() + ",\n" + combined + ",\n" + body


# Rows of each reporting table after loading, promoting and refreshing the snapshot.
LANDING_TO_MARTS_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart_name, (SELECT count(*) FROM ({_over_promoted_stores(sql)})) AS rows"
    for name, sql in MART_SQL.items()
)
