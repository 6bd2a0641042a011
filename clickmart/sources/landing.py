"""Typing the landing snapshot: JSON lines of zipped archives into the RAW tables.

The input is one row per line of every archive member (see
:mod:`clickmart.sources.archives`): ``archive_path, member_name, line_no, line``.

Rules
-----
* Only archives whose path ends in ``.zip`` are read.  The target table is the
  archive's base name without ``.jsonl.zip``; it must be one of the four event
  tables, else the archive is rejected as an unknown table.  Member names are
  ignored.
* Blank lines (empty or only white space) are skipped.  Every other line must
  be one JSON object.  Fields match columns by name, unknown fields are
  ignored, missing or null fields take the column default.
* uuid columns accept 8-4-4-4-12 hex in any case and are stored lower-case.
  Times are ``YYYY-MM-DD HH:MM:SS`` (or with ``T``), UTC, fraction dropped.
  A JSON number in a text column keeps its text as written.  Booleans must be
  JSON ``true`` / ``false``.
* A line that breaks a rule is bad, and its whole member is rejected; the rest
  of the load goes on.  The reason of a bad line is the first failing check of
  ``not_json``, ``bad_uuid``, ``bad_time``, ``bad_type``.

Everything is built-in Spark expressions: one ``from_json`` into a string map
per line (to see which fields are present and their values), plus regular
expressions on the raw line where the literal JSON token matters (numbers kept
as written, booleans that must be true or false).  Member verdicts are one
small aggregate per member, joined back to the lines by member key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import UUID_PATTERN, default_for
from clickmart.schemas import COLUMNS, EVENT_TABLES

ARCHIVE_SUFFIX = ".zip"
TABLE_SUFFIX = ".jsonl.zip"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
#: Everything up to the next JSON number that is not part of a string, and that number.
NEXT_NUMBER = (
    r'(?s)\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,}\]])"
)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def archive_base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def routed_table(path: Column) -> Column:
    """The RAW table an archive feeds, or null when its name is no event table."""
    base = archive_base_name(path)
    name = F.when(base.endswith(TABLE_SUFFIX), F.substring(base, F.lit(1), F.length(base) - len(TABLE_SUFFIX)))
    return F.when(path.endswith(ARCHIVE_SUFFIX) & name.isin(*EVENT_TABLES), name)


def archive_routes(lines: DataFrame) -> DataFrame:
    """One row per distinct archive: the table it feeds and whether it is routed."""
    paths = lines.select("archive_path").distinct()
    target = routed_table(F.col("archive_path"))
    status = (
        F.when(~F.col("archive_path").endswith(ARCHIVE_SUFFIX), "ignored")
        .when(target.isNull(), "unknown_table")
        .otherwise("routed")
    )
    return paths.select("archive_path", target.alias("target_table"), status.alias("status"))


def _is_blank(line: Column) -> Column:
    """Empty or only white space, Unicode's own included."""
    return line.rlike(r"(?U)^\s*\z")


def _fields(line: Column) -> Column:
    """The top-level fields of a line that is one JSON object, as text; null for any other line."""
    # As the only element of an array, a line with anything beside one object shows.
    return F.from_json(line, "array<map<string,string>>", STRICT_JSON)


def prepared(lines: DataFrame) -> DataFrame:
    """Lines of zip archives with ``target_table``, the RAW table they feed if any, and ``blank``.

    Lines that have these columns already, such as staged ones, are returned as they are.
    """
    if "target_table" in lines.columns:
        return lines
    return lines.where(F.col("archive_path").endswith(ARCHIVE_SUFFIX)).withColumns(
        {"target_table": routed_table(F.col("archive_path")), "blank": _is_blank(F.col("line"))}
    )


def typed_lines(lines: DataFrame, table: str) -> DataFrame:
    """Non-blank lines of one table's members, typed and checked.

    Adds the RAW columns of ``table`` and ``reason`` (null for a good line).
    Expects ``archive_path, member_name, line_no, line`` and keeps them.
    """
    cols = COLUMNS[table]
    boxed = F.concat(F.lit("["), "line", F.lit("]"))
    # A number in quotes keeps its text; the JSON reader would write it anew.
    parsed = lines.where(~_is_blank(F.col("line"))).select(
        "archive_path", "member_name", "line_no", "line", _fields(F.regexp_replace(boxed, NEXT_NUMBER, '$1"$2"')).alias("_all")
    ).withColumn("_m", F.when(F.size("_all") == 1, F.get("_all", F.lit(0))))

    values: dict[str, Column] = {}
    uuid_bad: list[Column] = []
    time_bad: list[Column] = []
    type_bad: list[Column] = []
    for name, kind in cols:
        raw = F.col("_m")[name]
        present = raw.isNotNull()
        if kind == "uuid":
            uuid_bad.append(present & ~raw.rlike(UUID_PATTERN))
            values[name] = F.coalesce(F.lower(raw), default_for(kind))
        elif kind == "time":
            # Times in the landing files are UTC wall-clock values; the explicit
            # offset keeps the parse independent of the session time zone.
            text = F.concat(F.regexp_replace(F.substring(raw, 1, 19), "T", " "), F.lit(" +0000"))
            ts = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss Z"))
            time_bad.append(present & (~raw.rlike(TIME_PATTERN) | ts.isNull()))
            values[name] = F.coalesce(ts, default_for(kind))
        elif kind == "bool":
            # The map holds true/false for a JSON boolean and for the strings
            # "true"/"false" alike; read as a boolean, a string gives null.
            value = F.from_json("line", f"{name} boolean", STRICT_JSON)[name]
            type_bad.append(present & value.isNull())
            values[name] = F.coalesce(value, default_for(kind))
        else:
            # An object or array is kept as written too, so without quotes around its numbers.
            nested = F.substring(raw, 1, 1).isin("{", "[")
            text = F.when(nested, F.get(_fields(boxed), F.lit(0))[name]).otherwise(raw)
            values[name] = F.coalesce(text, default_for(kind))

    def any_of(conds: list[Column]) -> Column:
        out = F.lit(False)
        for c in conds:
            out = out | F.coalesce(c, F.lit(False))
        return out

    # The JSON reader stops after the first object; text around it still makes
    # the line something other than one JSON object.
    one_object = F.col("line").rlike(r"(?s)^\s*\{.*\}\s*$")
    reason = (
        F.when(F.col("_m").isNull() | ~one_object, "not_json")
        .when(any_of(uuid_bad), "bad_uuid")
        .when(any_of(time_bad), "bad_time")
        .when(any_of(type_bad), "bad_type")
    )
    return parsed.select(
        "archive_path",
        "member_name",
        "line_no",
        *[values[n].alias(n) for n, _ in cols],
        reason.alias("reason"),
    )


def load_report(lines: DataFrame, errors: DataFrame | None = None) -> DataFrame:
    """Per archive member: target table, non-blank lines, bad lines and status.

    ``errors`` may pass in the already computed :func:`parse_errors` of ``lines``.
    """
    per_member_lines = prepared(lines).groupBy("archive_path", "member_name", "target_table").agg(
        F.count_if(~F.col("blank")).alias("lines")
    )
    errors = errors if errors is not None else parse_errors(lines)
    bad = errors.groupBy("archive_path", "member_name").agg(F.count(F.lit(1)).alias("bad_lines"))
    report = per_member_lines.join(bad, ["archive_path", "member_name"], "left").withColumn(
        "bad_lines", F.coalesce("bad_lines", F.lit(0)).cast("bigint")
    )
    status = (
        F.when(F.col("target_table").isNull(), "rejected_unknown_table")
        .when(F.col("bad_lines") > 0, "rejected_bad_line")
        .otherwise("loaded")
    )
    return report.select(
        "archive_path", "member_name", "target_table", "lines", "bad_lines", status.alias("status")
    )


def table_lines(lines: DataFrame, table: str) -> DataFrame:
    """Typed non-blank lines of the members routed to ``table``, with ``reason``."""
    return typed_lines(prepared(lines).where(F.col("target_table") == table), table)


def errors_of(typed: DataFrame, table: str) -> DataFrame:
    """Bad lines among the typed lines of ``table``."""
    return typed.where(F.col("reason").isNotNull()).select(
        "archive_path", "member_name", "line_no", F.lit(table).alias("target_table"), "reason"
    )


def accepted_of(typed: DataFrame, table: str, rejected: DataFrame) -> DataFrame:
    """RAW rows: good typed lines of members not in ``rejected`` (archive_path, member_name).

    ``rejected`` has one row per rejected member, small next to the lines, so
    adaptive execution can broadcast it after measuring it.
    """
    good = typed.where(F.col("reason").isNull()).join(rejected, ["archive_path", "member_name"], "left_anti")
    return good.select(*[n for n, _ in COLUMNS[table]])


def parse_errors(lines: DataFrame) -> DataFrame:
    """Every bad line of routed members, with its table and the first failing check."""
    out = None
    for table in EVENT_TABLES:
        errors = errors_of(table_lines(lines, table), table)
        out = errors if out is None else out.unionByName(errors)
    return out


def accepted_rows(lines: DataFrame, table: str, rejected: DataFrame | None = None) -> DataFrame:
    """RAW rows of ``table``: every good line of members without a bad line.

    ``rejected`` may pass in the already known ``archive_path, member_name`` of
    members with a bad line.
    """
    typed = table_lines(lines, table)
    if rejected is None:
        rejected = typed.where(F.col("reason").isNotNull()).select("archive_path", "member_name").distinct()
    return accepted_of(typed, table, rejected)
