"""Bronze: every landed raw line parsed into one typed row, or quarantined.

A line is rejected, with the first reason that applies, when it is not one
JSON object (``not_json``), when ``time`` is present and not a real calendar
day written yyyy-MM-dd (``bad_date``), when a measure or a coordinate is text
that is not a decimal number (``bad_number``), or when ``_ingested_at`` is
present and not an ISO-8601 instant (``bad_timestamp``).  Every other line
gives exactly one bronze row; repeated lines are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio import schemas as S
from pluvio.functions.rawjson import is_decimal_text, one_object
from pluvio.functions.timefmt import iso_day, iso_instant_to_utc
from pluvio.sources import tables

# Every raw key read as text; a JSON number keeps its digits.
_TEXT_RECORD = T.StructType([T.StructField(k, T.StringType()) for k in S.RAW_KEYS])

REJECT_REASONS = ["not_json", "bad_date", "bad_number", "bad_timestamp"]


# Text that Spark's JSON reader returns, quotes included, for the bare
# non-finite number tokens NaN, Infinity and -Infinity when a field is read as
# a string; a quoted JSON string never keeps its quotes.
_BARE_NON_FINITE = {'"NaN"': float("nan"), '"Infinity"': float("inf"), '"-Infinity"': float("-inf")}


def _numeric(text: Column) -> tuple[Column, Column]:
    """(value, is_bad) of a numeric raw key from its text.

    A JSON number or a quoted decimal number is cast; a bare NaN or
    Infinity token gives that double; NULL or absent gives NULL.  Any other
    value (quoted non-decimal text, booleans, objects) is bad.
    """
    is_decimal = is_decimal_text(text)
    value = F.when(is_decimal, text.try_cast("double"))
    for token, number in _BARE_NON_FINITE.items():
        value = value.when(text == token, F.lit(number))
    bad = text.isNotNull() & ~is_decimal & ~text.isin(*_BARE_NON_FINITE)
    return value, bad


def text_record(line: Column) -> Column:
    """The raw record's 17 keys as text, or NULL when the line is not one JSON object."""
    return one_object(line, _TEXT_RECORD)


def parse_raw_lines(raw: DataFrame) -> DataFrame:
    """Parse raw lines into bronze columns plus a ``reason`` (NULL when accepted).

    Input columns: file_path, line_number, line.  Output keeps those three,
    adds ``reason`` and the 17 bronze columns.  It is a chain of narrow
    projections (no shuffle, all native expressions).  Each stage computes an
    expensive expression once; Catalyst does not collapse a stage into the
    next when that would evaluate the parser or a regex twice.
    """
    line = F.col("line")
    # Stage 1: the JSON parse.
    stage1 = raw.select("file_path", "line_number", "line", text_record(line).alias("r"))
    r = F.col("r")
    # Stage 2: typed values and one flag per rejection rule.
    numeric = {k: _numeric(r[k]) for k in S.NUMERIC_KEYS}
    stage2 = stage1.select(
        "file_path",
        "line_number",
        "line",
        r.isNotNull().alias("is_object"),
        r["time"].isNotNull().alias("has_time"),
        iso_day(r["time"]).alias("weather_date"),
        reduce(lambda a, b: a | b, [bad for _, bad in numeric.values()]).alias("bad_number"),
        r["_ingested_at"].isNotNull().alias("has_ingested_at"),
        iso_instant_to_utc(r["_ingested_at"]).alias("ingested_at"),
        *[r[k].alias(k) for k in ["location_id", "city", "state", "country", "source", "source_url"]],
        r["_batch_id"].alias("batch_id"),
        *[numeric[k][0].alias(k) for k in S.NUMERIC_KEYS],
    )
    # Stage 3: the first reason that applies.
    reason = (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when(F.col("has_time") & F.col("weather_date").isNull(), F.lit("bad_date"))
        .when(F.col("bad_number"), F.lit("bad_number"))
        .when(F.col("has_ingested_at") & F.col("ingested_at").isNull(), F.lit("bad_timestamp"))
    )
    # The one-row ``inline`` is a barrier: a filter on its output (accepted
    # lines, non-null keys) cannot be pushed below it, so Catalyst does not
    # copy the parse into the filter and evaluate it a second time.
    out = F.struct(
        F.col("file_path"), F.col("line_number"), F.col("line"), reason.alias("reason"),
        *[F.col(c) for c in S.BRONZE_COLUMNS],
    )
    return stage2.select(F.inline(F.array(out)))


def bronze_from_parsed(parsed: DataFrame) -> DataFrame:
    """Accepted lines of :func:`parse_raw_lines` as bronze rows."""
    return parsed.where(F.col("reason").isNull()).select(*S.BRONZE_COLUMNS)


def quarantine_from_parsed(parsed: DataFrame) -> DataFrame:
    """Rejected lines of :func:`parse_raw_lines` with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*S.QUARANTINE_COLUMNS)


def build_bronze(raw: DataFrame) -> DataFrame:
    """Typed bronze rows of raw lines (file_path, line_number, line)."""
    return bronze_from_parsed(parse_raw_lines(raw))


def build_quarantine(raw: DataFrame) -> DataFrame:
    """Rejected raw lines with file_path, line_number, line and reason."""
    return quarantine_from_parsed(parse_raw_lines(raw))


def bronze_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze table of all landed raw lines."""
    return build_bronze(tables.raw_lines(spark, data_dir))


def quarantine_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that cannot become bronze rows, with the reason."""
    return build_quarantine(tables.raw_lines(spark, data_dir))


# DuckDB SQL stating the bronze rules over a view ``weather_raw_lines``; used
# as an independent check of the Spark plan.  ``rejected`` is NULL for
# accepted lines.
_NUM = "[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?"
_ISO = "\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?(Z|[+-]\\d{2}(:?\\d{2})?)"


def _sql_number(key: str) -> str:
    t = f"json_type(j, '$.{key}')"
    v = f"(j->>'$.{key}')"
    return (
        f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN NULL "
        f"WHEN {t} = 'VARCHAR' THEN CASE WHEN regexp_full_match({v}, '{_NUM}') THEN CAST({v} AS DOUBLE) END "
        f"ELSE TRY_CAST({v} AS DOUBLE) END"
    )


def _sql_bad_number(key: str) -> str:
    t = f"json_type(j, '$.{key}')"
    v = f"(j->>'$.{key}')"
    return (
        f"({t} = 'VARCHAR' AND NOT regexp_full_match({v}, '{_NUM}')) "
        f"OR ({t} NOT IN ('VARCHAR', 'NULL') AND TRY_CAST({v} AS DOUBLE) IS NULL)"
    )


PARSED_LINES_SQL = f"""
SELECT file_path, line_number, line,
  CASE
    WHEN j IS NULL OR json_type(j) <> 'OBJECT' OR NOT (trim(line) LIKE '{{%' AND trim(line) LIKE '%}}') THEN 'not_json'
    WHEN json_type(j, '$.time') IS NOT NULL AND json_type(j, '$.time') <> 'NULL'
         AND NOT (json_type(j, '$.time') = 'VARCHAR' AND regexp_full_match(j->>'$.time', '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                  AND TRY_CAST(j->>'$.time' AS DATE) IS NOT NULL) THEN 'bad_date'
    WHEN {' OR '.join('(' + _sql_bad_number(k) + ')' for k in S.NUMERIC_KEYS)} THEN 'bad_number'
    WHEN json_type(j, '$._ingested_at') IS NOT NULL AND json_type(j, '$._ingested_at') <> 'NULL'
         AND NOT (regexp_full_match(j->>'$._ingested_at', '{_ISO}')
                  AND TRY_CAST(j->>'$._ingested_at' AS TIMESTAMPTZ) IS NOT NULL) THEN 'bad_timestamp'
  END AS rejected,
  TRY_CAST(j->>'$.time' AS DATE) AS weather_date,
  j->>'$.location_id' AS location_id, j->>'$.city' AS city, j->>'$.state' AS state,
  j->>'$.country' AS country,
  {_sql_number('latitude')} AS latitude, {_sql_number('longitude')} AS longitude,
  {', '.join(_sql_number(m) + ' AS ' + m for m in S.MEASURES)},
  j->>'$.source' AS source, j->>'$.source_url' AS source_url,
  timezone('UTC', TRY_CAST(j->>'$._ingested_at' AS TIMESTAMPTZ)) AS ingested_at,
  j->>'$._batch_id' AS batch_id
FROM (SELECT *, CASE WHEN coalesce(json_valid(line), false) THEN line END AS j FROM weather_raw_lines)
"""

BRONZE_DAILY_WEATHER_SQL = (
    f"WITH parsed AS ({PARSED_LINES_SQL}) SELECT {', '.join(S.BRONZE_COLUMNS)} FROM parsed WHERE rejected IS NULL"
)

QUARANTINE_RAW_LINES_SQL = (
    f"WITH parsed AS ({PARSED_LINES_SQL}) "
    "SELECT file_path, line_number, line, rejected AS reason FROM parsed WHERE rejected IS NOT NULL"
)
