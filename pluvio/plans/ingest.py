"""Ingestion: request planning, response validation and landing raw records.

A run (``run_id``) requests each catalog location for a look-back window.
Its recorded responses are validated one by one; a run lands only when every
response is usable, and then each response gives one raw record per day.
Landing writes one JSON Lines folder per run, moved into place atomically
by Spark's commit protocol, so a partially written run is never visible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio import schemas as S
from pluvio.functions.numeric import decimal_text
from pluvio.functions.rawjson import one_object, value_kind
from pluvio.functions.timefmt import utc_iso_string, utc_wall_clock
from pluvio.sources import fs, lines, tables

ARCHIVE_BASE_URL = "https://archive.weather-api.example/v1/archive"
REQUEST_TIMEZONE = "America/Sao_Paulo"
LAG_DAYS = 2
DAYS_BACK = 30

_ARRAYS = ["time"] + S.MEASURES

# Values are read as text first, so that one of an unexpected kind spoils only itself.
_BODY = T.StructType([T.StructField(k, T.StringType()) for k in ("latitude", "longitude", "daily")])
_DAILY = T.StructType([T.StructField(a, T.StringType()) for a in _ARRAYS])

FAILED_OUTCOMES = ["http_error", "not_json", "ragged"]


# ---------------------------------------------------------------- planning


def request_url(lat: Column, lon: Column, start: Column, end: Column, base_url: str = ARCHIVE_BASE_URL) -> Column:
    """Archive-API URL for one location and date window (NULL without coordinates).

    Coordinates are written in their shortest round-trip decimal form
    (-46.0, -23.5505, 0.00098); the variable list and time zone are
    percent-encoded.
    """
    daily = F.url_encode(F.lit(",".join(S.MEASURES)))
    tz = F.url_encode(F.lit(REQUEST_TIMEZONE))
    url = F.concat(
        F.lit(base_url + "?latitude="),
        decimal_text(lat),
        F.lit("&longitude="),
        decimal_text(lon),
        F.lit("&start_date="),
        F.date_format(start, "yyyy-MM-dd"),
        F.lit("&end_date="),
        F.date_format(end, "yyyy-MM-dd"),
        F.lit("&daily="),
        daily,
        F.lit("&timezone="),
        tz,
    )
    return F.when(lat.isNotNull() & lon.isNotNull(), url)


def plan_requests(
    catalog: DataFrame,
    as_of: dt.date,
    days_back: int = DAYS_BACK,
    base_url: str = ARCHIVE_BASE_URL,
    lag_days: int = LAG_DAYS,
) -> DataFrame:
    """One request per catalog row: the window ends ``lag_days`` before ``as_of``.

    Both ends are included, so the default window has 31 days.
    """
    end = F.date_sub(F.lit(as_of), lag_days)
    start = F.date_sub(end, days_back)
    return catalog.select(
        *S.LOCATION_FIELDS,
        start.alias("start_date"),
        end.alias("end_date"),
        request_url(F.col("latitude"), F.col("longitude"), start, end, base_url).alias("request_url"),
    )


# ---------------------------------------------------------------- validation


def _number(text: Column) -> Column:
    """A measure from its JSON text; NULL if it is not a number."""
    return F.when(text == '"NaN"', F.lit(float("nan"))).otherwise(text.try_cast("double"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Responses with their parsed body, outcome and number of days.

    outcome is the first that applies: http_error, not_json, ragged, empty,
    missing_variable, ok.  days counts daily.time (0 when absent) and is NULL
    when the body is not one JSON object.
    """
    objects = responses.withColumn("b", one_object(F.col("body"), _BODY))
    objects = objects.withColumn("d", one_object(F.col("b.daily"), _DAILY))
    arrays = {a: F.from_json(F.col("d")[a], T.ArrayType(T.StringType())) for a in _ARRAYS}
    daily = F.struct(arrays["time"].alias("time"), *[F.transform(arrays[m], _number).alias(m) for m in S.MEASURES])
    # The one-row ``inline`` keeps Catalyst from copying the parse into later filters.
    whole = F.struct(
        *[F.col(c) for c in responses.columns],
        F.col("b").isNotNull().alias("is_object"),
        F.struct("b.latitude", "b.longitude", daily.alias("daily")).alias("b"),
    )
    df = objects.select(F.inline(F.array(whole)))
    is_object, daily = F.col("is_object"), F.col("b.daily")
    sizes = F.array_compact(F.array(*[F.when(daily[a].isNotNull(), F.size(daily[a])) for a in _ARRAYS]))
    ragged = F.size(F.array_distinct(sizes)) > 1
    empty = F.coalesce(F.array_max(sizes), F.lit(0)) == 0
    missing = F.lit(False)
    for m in S.MEASURES:
        missing = missing | daily[m].isNull()
    ok_status = F.coalesce(F.col("status_code").between(200, 299), F.lit(False))
    outcome = (
        F.when(~ok_status, F.lit("http_error"))
        .when(~is_object, F.lit("not_json"))
        .when(ragged, F.lit("ragged"))
        .when(empty, F.lit("empty"))
        .when(missing, F.lit("missing_variable"))
        .otherwise(F.lit("ok"))
    )
    days = F.when(is_object, F.coalesce(F.size(daily["time"]).cast("bigint"), F.lit(0).cast("bigint")))
    days = F.when(is_object & daily["time"].isNull(), F.lit(0).cast("bigint")).otherwise(days)
    return df.withColumn("outcome", outcome).withColumn("days", days)


def validate_responses(responses: DataFrame) -> DataFrame:
    """One row per response: response_id, run_id, location_id, status_code, outcome, days."""
    p = parse_responses(responses)
    return p.select(
        F.col("response_id").cast("bigint"), "run_id", "location_id", "status_code", "outcome", "days"
    )


def run_outcomes(responses: DataFrame) -> DataFrame:
    """Per run: responses, failed responses, whether it lands, records, time range.

    A partial aggregation per run: a run with very many responses collapses
    map-side to one row per task.
    """
    p = parse_responses(responses)
    failed = F.col("outcome").isin(*FAILED_OUTCOMES)
    agg = p.groupBy("run_id").agg(
        F.min("batch_id").alias("batch_id"),
        F.count(F.lit(1)).alias("responses"),
        F.count_if(failed).alias("failed_responses"),
        F.coalesce(F.sum(F.when(~failed, F.col("days"))), F.lit(0)).cast("bigint").alias("days_total"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    succeeded = F.col("failed_responses") == 0
    return agg.select(
        "run_id",
        "batch_id",
        "responses",
        "failed_responses",
        succeeded.alias("succeeded"),
        F.when(succeeded, F.col("days_total")).otherwise(F.lit(0).cast("bigint")).alias("records"),
        "first_requested_at",
        "last_requested_at",
    )


def failure_rates(responses: DataFrame) -> DataFrame:
    """Per location: responses, broken ones, empty ones and the failure rate."""
    p = validate_responses(responses)
    agg = p.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("outcome").isin(*FAILED_OUTCOMES)).alias("failed"),
        F.count_if(F.col("outcome") == "empty").alias("empty"),
    )
    return agg.withColumn("failure_rate", F.col("failed") / F.col("responses"))


def coordinate_drift(responses: DataFrame, radius_km: float = 6371.0) -> DataFrame:
    """Great-circle distance between requested and reported grid coordinates (haversine)."""
    p = parse_responses(responses).withColumn("parsed", F.try_parse_json("body"))
    latitude, longitude = (value_kind(F.col("body"), F.col("parsed"), k) for k in ("latitude", "longitude"))
    numeric = (latitude == "number") & (longitude == "number")
    p = p.where(F.col("is_object") & numeric & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    glat = F.col("b.latitude").try_cast("double")
    glon = F.col("b.longitude").try_cast("double")
    out = p.select(
        F.col("response_id").cast("bigint"), "location_id", "latitude", "longitude",
        glat.alias("grid_latitude"), glon.alias("grid_longitude"),
    ).where(F.col("grid_latitude").isNotNull() & F.col("grid_longitude").isNotNull())
    phi1, phi2 = F.radians("latitude"), F.radians("grid_latitude")
    dphi = F.radians(F.col("grid_latitude") - F.col("latitude"))
    dlmb = F.radians(F.col("grid_longitude") - F.col("longitude"))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    dist = 2 * radius_km * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
    return out.withColumn("distance_km", dist)


# ---------------------------------------------------------------- records


def records_from_responses(responses: DataFrame, skip_runs: list[str] | None = None) -> DataFrame:
    """Raw daily records of every run whose responses are all usable.

    Failed runs are found with one partial aggregation per run (a short list,
    one id per failed run) and removed with an anti join that Spark
    broadcasts only after measuring it.  Each remaining response gives one
    record per element of daily.time, taking element i of each measure
    array (NULL when the array or the element is missing).  Location fields
    come from the response's own columns; nothing is deduplicated.
    """
    p = parse_responses(responses)
    if skip_runs:
        p = p.where(~F.col("run_id").isin(*skip_runs))
    failed_runs = p.where(F.col("outcome").isin(*FAILED_OUTCOMES)).select("run_id").distinct()
    good = p.join(failed_runs, "run_id", "left_anti")
    exploded = good.select(
        "*", F.posexplode(F.coalesce(F.col("b.daily.time"), F.array().cast("array<string>"))).alias("i", "t")
    )
    ingested = utc_iso_string(utc_wall_clock(F.col("requested_at")))
    return exploded.select(
        "run_id",
        F.col("t").alias("time"),
        *[F.get(F.col(f"b.daily.{m}"), F.col("i")).alias(m) for m in S.MEASURES],
        "location_id",
        "city",
        "state",
        "country",
        "latitude",
        "longitude",
        F.lit(S.ARCHIVE_SOURCE).alias("source"),
        F.col("request_url").alias("source_url"),
        ingested.alias("_ingested_at"),
        F.col("batch_id").alias("_batch_id"),
    )


def land_records(records: DataFrame, landing_root: str) -> int:
    """Write records as JSON Lines, one folder ``run_id=<id>`` per run; return the count.

    Dynamic partition overwrite stages each run's files and moves the run's
    folder into place when the job commits, so readers never see half a run
    and a rerun replaces (never duplicates) a run's folder.  Null fields are
    written as null so every line carries all 17 keys; non-ASCII text is
    written unescaped.  A run's records come together first, so it is one file
    unless it is large.  The number of records written is observed on the
    write itself, with no second pass over the data.
    """
    seen = Observation("landed_records")
    (
        records.hint("rebalance", "run_id").observe(seen, F.count(F.lit(1)).alias("records"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy("run_id")
        .json(landing_root)
    )
    return int(seen.get["records"])


def landed_runs(spark: SparkSession, landing_root: str) -> list[str]:
    """Run ids whose folder exists (and is therefore complete) under the landing root."""
    return fs.partition_values(spark, landing_root, "run_id")


def ingest_into(spark: SparkSession, responses: DataFrame, landing_root: str) -> DataFrame:
    """Land every usable run not landed yet; report every run.

    Returns one row per run: run_id, batch_id, succeeded, records, landed
    (newly written now), path and reason.  Runs already present under the
    landing root are never rewritten.
    """
    done = landed_runs(spark, landing_root)
    outcomes = run_outcomes(responses)
    new_records = records_from_responses(responses, skip_runs=done)
    if not new_records.isEmpty():
        written = land_records(new_records, landing_root)
        expected = outcomes.where(F.col("succeeded") & ~F.col("run_id").isin(*(done or [""]))).agg(
            F.coalesce(F.sum("records"), F.lit(0))
        ).first()[0]
        if written != expected:
            raise RuntimeError(f"landed {written} records where the run report expects {expected}")
    newly = F.col("succeeded") & ~F.col("run_id").isin(*done) if done else F.col("succeeded")
    return outcomes.select(
        "run_id",
        "batch_id",
        "succeeded",
        "records",
        newly.alias("landed"),
        F.when(F.col("succeeded"), F.concat(F.lit(landing_root.rstrip("/") + "/run_id="), F.col("run_id"))).alias("path"),
        F.when(~F.col("succeeded"), F.concat(F.col("failed_responses").cast("string"), F.lit(" failed responses"))).alias(
            "reason"
        ),
    )


def read_landed_records(spark: SparkSession, landing_root: str) -> DataFrame:
    """Landed raw records with their typed columns (empty when nothing landed)."""
    if not fs.exists(spark, landing_root):
        return spark.createDataFrame([], S.RAW_RECORD_DDL)
    return spark.read.schema(S.RAW_RECORD_DDL).json(landing_root).select(*S.RAW_KEYS)


def read_landed(spark: SparkSession, landing_root: str) -> DataFrame:
    """Landed JSON Lines as raw lines: file_path below the landing root, line_number, line."""
    return lines.number_lines(lines.scan_lines(spark, landing_root, "*.json"))


# ---------------------------------------------------------------- jobs


def request_plan(spark: SparkSession, data_dir: str, as_of: dt.date | None = None, days_back: int = DAYS_BACK) -> DataFrame:
    """Requests for the look-back window of run date ``as_of`` (default: today, UTC)."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    return plan_requests(tables.locations(spark, data_dir), as_of, days_back)


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and number of days of every recorded response."""
    return validate_responses(tables.responses(spark, data_dir))


def response_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each ingestion run may be landed, and how many records it yields."""
    return run_outcomes(tables.responses(spark, data_dir))


def location_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each location's requests came back broken."""
    return failure_rates(tables.responses(spark, data_dir))


def response_coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between requested coordinates and the grid point of each response."""
    return coordinate_drift(tables.responses(spark, data_dir))


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily records of every run whose responses are all valid."""
    return records_from_responses(tables.responses(spark, data_dir)).drop("run_id")


def ingest_resume(spark: SparkSession, data_dir: str, landed: list[str] | None = None) -> DataFrame:
    """Records of the runs not in ``landed`` (all runs when it is empty)."""
    return records_from_responses(tables.responses(spark, data_dir), skip_runs=list(landed or [])).drop("run_id")


# DuckDB SQL for the response checks, as independent checks.  ``j`` is the
# body when it is one JSON object, else NULL.
_SIZE_SQL = ", ".join(
    f"CASE WHEN json_type(j, '$.daily.{a}') = 'ARRAY' THEN json_array_length(j, '$.daily.{a}') END AS n_{a}"
    for a in _ARRAYS
)
_PRESENT_SQL = "list_filter([" + ", ".join(f"n_{a}" for a in _ARRAYS) + "], lambda x: x IS NOT NULL)"
_MISSING_SQL = " OR ".join(f"n_{m} IS NULL" for m in S.MEASURES)

RESPONSE_OUTCOMES_CTE = f"""
parsed AS (
  SELECT *, CASE WHEN coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
                  AND trim(body) LIKE '{{%' AND trim(body) LIKE '%}}' THEN body END AS j
  FROM weather_responses
),
sized AS (SELECT *, {_SIZE_SQL} FROM parsed),
judged AS (
  SELECT *,
    CASE
      WHEN status_code < 200 OR status_code > 299 THEN 'http_error'
      WHEN j IS NULL THEN 'not_json'
      WHEN len(list_distinct({_PRESENT_SQL})) > 1 THEN 'ragged'
      WHEN coalesce(json_type(j, '$.daily'), 'NULL') = 'NULL' OR coalesce(list_max({_PRESENT_SQL}), 0) = 0 THEN 'empty'
      WHEN {_MISSING_SQL} THEN 'missing_variable'
      ELSE 'ok'
    END AS outcome,
    CASE WHEN j IS NOT NULL THEN CAST(coalesce(n_time, 0) AS BIGINT) END AS days
  FROM sized
)
"""

RESPONSE_VALIDATION_SQL = f"""
WITH {RESPONSE_OUTCOMES_CTE}
SELECT CAST(response_id AS BIGINT) AS response_id, run_id, location_id, status_code, outcome, days FROM judged
"""

RESPONSE_RUN_OUTCOMES_SQL = f"""
WITH {RESPONSE_OUTCOMES_CTE},
runs AS (
  SELECT run_id, min(batch_id) AS batch_id, count(*) AS responses,
    count(*) FILTER (WHERE outcome IN ('http_error', 'not_json', 'ragged')) AS failed_responses,
    coalesce(sum(days) FILTER (WHERE outcome NOT IN ('http_error', 'not_json', 'ragged')), 0) AS days_total,
    min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
  FROM judged GROUP BY run_id
)
SELECT run_id, batch_id, CAST(responses AS BIGINT) AS responses, CAST(failed_responses AS BIGINT) AS failed_responses,
  failed_responses = 0 AS succeeded,
  CAST(CASE WHEN failed_responses = 0 THEN days_total ELSE 0 END AS BIGINT) AS records,
  timezone('UTC', first_requested_at) AS first_requested_at, timezone('UTC', last_requested_at) AS last_requested_at
FROM runs
"""

LOCATION_FAILURE_RATE_SQL = f"""
WITH {RESPONSE_OUTCOMES_CTE}
SELECT location_id, CAST(count(*) AS BIGINT) AS responses,
  CAST(count(*) FILTER (WHERE outcome IN ('http_error', 'not_json', 'ragged')) AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE outcome = 'empty') AS BIGINT) AS empty,
  count(*) FILTER (WHERE outcome IN ('http_error', 'not_json', 'ragged')) / count(*) AS failure_rate
FROM judged GROUP BY location_id
"""

RESPONSE_COORDINATE_DRIFT_SQL = f"""
WITH {RESPONSE_OUTCOMES_CTE},
g AS (
  SELECT response_id, location_id, latitude, longitude,
    CAST(j->>'$.latitude' AS DOUBLE) AS grid_latitude, CAST(j->>'$.longitude' AS DOUBLE) AS grid_longitude
  FROM judged
  WHERE j IS NOT NULL AND json_type(j, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(j, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT CAST(response_id AS BIGINT) AS response_id, location_id, latitude, longitude, grid_latitude, grid_longitude,
  2 * 6371.0 * asin(sqrt(least(1.0,
    pow(sin(radians(grid_latitude - latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(grid_latitude)) * pow(sin(radians(grid_longitude - longitude) / 2), 2)
  ))) AS distance_km
FROM g
"""

_ELEMENT_SQL = ", ".join(
    f"CAST(j->>('$.daily.{m}[' || i || ']') AS DOUBLE) AS {m}" for m in S.MEASURES
)

INGEST_RESPONSES_SQL = f"""
WITH {RESPONSE_OUTCOMES_CTE},
failed AS (SELECT DISTINCT run_id FROM judged WHERE outcome IN ('http_error', 'not_json', 'ragged')),
good AS (SELECT * FROM judged WHERE j IS NOT NULL AND run_id NOT IN (SELECT run_id FROM failed)),
idx AS (SELECT *, unnest(range(CAST(coalesce(n_time, 0) AS BIGINT))) AS i FROM good)
SELECT j->>('$.daily.time[' || i || ']') AS time, {_ELEMENT_SQL},
  location_id, city, state, country, latitude, longitude,
  '{S.ARCHIVE_SOURCE}' AS source, request_url AS source_url,
  strftime(timezone('UTC', requested_at), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS _ingested_at,
  batch_id AS _batch_id
FROM idx
"""


# DuckDB SQL of the request plan for today's run (UTC date), as an independent check.
REQUEST_PLAN_SQL = f"""
WITH w AS (SELECT *, CAST(timezone('UTC', now()) AS DATE) - {LAG_DAYS} AS end_date FROM weather_locations)
SELECT location_id, city, state, country, latitude, longitude,
  CAST(end_date - {DAYS_BACK} AS DATE) AS start_date, CAST(end_date AS DATE) AS end_date,
  CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN
    '{ARCHIVE_BASE_URL}?latitude=' || CAST(latitude AS VARCHAR) || '&longitude=' || CAST(longitude AS VARCHAR)
    || '&start_date=' || strftime(end_date - {DAYS_BACK}, '%Y-%m-%d') || '&end_date=' || strftime(end_date, '%Y-%m-%d')
    || '&daily={"%2C".join(S.MEASURES)}&timezone={REQUEST_TIMEZONE.replace("/", "%2F")}'
  END AS request_url
FROM w
"""
