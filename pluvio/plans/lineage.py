"""Version lineage: what happened to every raw line and every version."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.plans.bronze import BRONZE_DAILY_WEATHER_SQL, PARSED_LINES_SQL, build_bronze, parse_raw_lines
from pluvio.plans.silver import (
    TIE_BREAK_COLUMNS,
    VERSION_ORDER_COLUMNS,
    SILVER_ROWS_CTE,
    VERSION_ORDER_SQL,
    build_silver,
)
from pluvio.sources import tables

# Every bronze column beyond the key, in silver's ranking order: the struct
# of these, compared with NULL lowest, orders versions exactly as silver does.
_ORDER_FIELDS = VERSION_ORDER_COLUMNS + TIE_BREAK_COLUMNS


def version_order_struct() -> Column:
    """A struct whose maximum is the version silver keeps for a key."""
    return F.struct(*[F.col(c) for c in _ORDER_FIELDS])


def drop_accounting(raw: DataFrame) -> DataFrame:
    """Count raw lines by outcome: quarantined, missing a key, superseded or kept.

    Two aggregations and no filter: lines are first counted per (outcome,
    weather_date, location_id), where keyed rows carry a NULL outcome and
    dropped rows no key; then per outcome, where a keyed group yields one
    kept row and the rest superseded.  Partial aggregation collapses a key
    with many versions map-side.
    """
    parsed = parse_raw_lines(raw)
    outcome = (
        F.when(F.col("reason").isNotNull(), F.lit("quarantined"))
        .when(F.col("weather_date").isNull(), F.lit("null_weather_date"))
        .when(F.col("location_id").isNull(), F.lit("null_location_id"))
    )
    labelled = parsed.select(outcome.alias("outcome"), *S.SILVER_KEY).select(
        "outcome",
        *[F.when(F.col("outcome").isNull(), F.col(k)).alias(k) for k in S.SILVER_KEY],
    )
    per_key = labelled.groupBy("outcome", *S.SILVER_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_outcome = per_key.groupBy("outcome").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("keys"))
    rows = F.when(
        F.col("outcome").isNull(),
        F.array(
            F.struct(F.lit("kept").alias("outcome"), F.col("keys").alias("rows")),
            F.struct(F.lit("superseded").alias("outcome"), (F.col("lines") - F.col("keys")).alias("rows")),
        ),
    ).otherwise(F.array(F.struct(F.col("outcome").alias("outcome"), F.col("lines").alias("rows"))))
    out = per_outcome.select(F.inline(rows))
    return out.select("outcome", F.col("rows").cast("bigint")).where(F.col("rows") > 0)


def _keyed_bronze(raw: DataFrame) -> DataFrame:
    b = build_bronze(raw)
    return b.where(F.col("weather_date").isNotNull() & F.col("location_id").isNotNull())


def _differs(col: str) -> Column:
    """True when a measure takes more than one value in a group (NULL and NaN are values)."""
    c = F.col(col)
    mixed_null = (F.count_if(c.isNull()) > 0) & (F.count(c) > 0)
    return mixed_null | F.coalesce(F.min(c) != F.max(c), F.lit(False))


def versions(bronze_keyed: DataFrame) -> DataFrame:
    """Per (weather_date, location_id): versions, batches, time range, revised."""
    revised = reduce(lambda a, b: a | b, [_differs(m) for m in S.MEASURES])
    return bronze_keyed.groupBy(*S.SILVER_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        revised.alias("revised"),
    )


def revisions(bronze_keyed: DataFrame) -> DataFrame:
    """Per key and measure with at least two distinct values: range and kept value.

    A key's versions are reduced to their different sets of measures, map-side
    first; only keys with more than one set are spread over the measures.
    """
    # Adding zero makes -0.0 equal to 0.0.
    values = F.struct(*[(F.col(m) + 0.0).alias(m) for m in S.MEASURES])
    per_key = bronze_keyed.groupBy(*S.SILVER_KEY).agg(
        F.collect_set(values).alias("seen"), F.max_by(values, version_order_struct()).alias("latest")
    )
    measures = [
        F.struct(
            F.lit(m).alias("measure"),
            F.array_distinct(F.col("seen")[m]).alias("values"),
            F.col("latest")[m].alias("latest_value"),
        )
        for m in S.MEASURES
    ]
    long = per_key.where(F.size("seen") > 1).select(*S.SILVER_KEY, F.inline(F.array(*measures)))
    return long.where(F.size("values") >= 2).select(
        *S.SILVER_KEY,
        "measure",
        F.size("values").cast("bigint").alias("distinct_values"),
        F.array_min("values").alias("min_value"),
        F.array_max("values").alias("max_value"),
        "latest_value",
    )


def arrival_profile(bronze: DataFrame) -> DataFrame:
    """Per lag in days from observed day to ingestion day: rows, locations, kept.

    The newest ingestion wins, so a key's kept version is one with its largest
    lag.  Versions are counted per key and lag first; only these counts are
    compared within a key.
    """
    lag = F.datediff(F.to_date("ingested_at"), F.col("weather_date")).alias("lag_days")
    timed = bronze.where(F.col("weather_date").isNotNull() & F.col("ingested_at").isNotNull())
    counted = timed.groupBy(*S.SILVER_KEY, lag).agg(F.count(F.lit(1)).alias("n"))
    longest = F.max("lag_days").over(Window.partitionBy(*S.SILVER_KEY))
    return counted.withColumn("is_kept", F.col("location_id").isNotNull() & (F.col("lag_days") == longest)).groupBy("lag_days").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("location_id").alias("locations"),
        F.count_if("is_kept").alias("kept"),
    )


def freshness(silver: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Per location: newest observed day and ingestion, days behind ``as_of``."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of)
    per = silver.groupBy("location_id").agg(
        F.max("weather_date").alias("last_weather_date"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count(F.lit(1)).alias("days_present"),
    )
    return per.select(
        "location_id",
        "last_weather_date",
        "last_ingested_at",
        F.datediff(as_of_col, F.col("last_weather_date")).alias("days_behind"),
        "days_present",
    )


def silver_drop_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every raw line between landing and silver."""
    return drop_accounting(tables.raw_lines(spark, data_dir))


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions landed per location and day, and whether measures were revised."""
    return versions(_keyed_bronze(tables.raw_lines(spark, data_dir)))


def measure_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values revisions produced per location, day and measure, and the kept value."""
    return revisions(_keyed_bronze(tables.raw_lines(spark, data_dir)))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after the observed day versions arrive, and how many win."""
    return arrival_profile(build_bronze(tables.raw_lines(spark, data_dir)))


def location_freshness(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Newest day and ingestion per location, and its lag behind ``as_of``.

    Without ``as_of`` the lag is measured against the UTC day of the newest
    ingestion in silver, i.e. how far each location trails the freshest data.
    """
    silver = build_silver(tables.raw_lines(spark, data_dir))
    if as_of is None:
        newest = silver.agg(F.to_date(F.max("ingested_at")).alias("d")).first()["d"]
        as_of = newest or dt.date.today()
    return freshness(silver, as_of)


# DuckDB SQL for the lineage audits, as independent checks.
SILVER_DROP_ACCOUNTING_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL}),
labelled AS (
  SELECT CASE WHEN rejected IS NOT NULL THEN 'quarantined' WHEN weather_date IS NULL THEN 'null_weather_date'
              WHEN location_id IS NULL THEN 'null_location_id' END AS outcome, weather_date, location_id
  FROM parsed
),
keyed AS (SELECT count(*) AS n FROM labelled WHERE outcome IS NULL GROUP BY weather_date, location_id),
counts AS (
  SELECT outcome, count(*) AS rows FROM labelled WHERE outcome IS NOT NULL GROUP BY outcome
  UNION ALL SELECT 'kept', count(*) FROM keyed
  UNION ALL SELECT 'superseded', coalesce(sum(n - 1), 0) FROM keyed
)
SELECT outcome, CAST(rows AS BIGINT) AS rows FROM counts WHERE rows > 0
"""

_REVISED_SQL = " OR ".join(
    f"(count(*) FILTER (WHERE {m} IS NULL) > 0 AND count({m}) > 0) OR coalesce(min({m}) <> max({m}), false)"
    for m in S.MEASURES
)

VERSION_HISTORY_SQL = f"""
WITH bronze AS ({BRONZE_DAILY_WEATHER_SQL})
SELECT weather_date, location_id, CAST(count(*) AS BIGINT) AS versions,
  CAST(count(DISTINCT batch_id) AS BIGINT) AS batches,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at, ({_REVISED_SQL}) AS revised
FROM bronze WHERE weather_date IS NOT NULL AND location_id IS NOT NULL GROUP BY weather_date, location_id
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH bronze AS ({BRONZE_DAILY_WEATHER_SQL}),
r AS (
  SELECT *, CASE WHEN location_id IS NOT NULL THEN
      row_number() OVER (PARTITION BY weather_date, location_id ORDER BY {VERSION_ORDER_SQL}) END AS rn
  FROM bronze WHERE weather_date IS NOT NULL
)
SELECT CAST(CAST(ingested_at AS DATE) - weather_date AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT location_id) AS BIGINT) AS locations, CAST(count(*) FILTER (WHERE rn = 1) AS BIGINT) AS kept
FROM r WHERE ingested_at IS NOT NULL GROUP BY 1
"""

LOCATION_FRESHNESS_SQL = f"""
WITH {SILVER_ROWS_CTE},
newest AS (SELECT CAST(max(ingested_at) AS DATE) AS as_of FROM silver)
SELECT location_id, max(weather_date) AS last_weather_date, max(ingested_at) AS last_ingested_at,
  CAST((SELECT as_of FROM newest) - max(weather_date) AS INTEGER) AS days_behind,
  CAST(count(*) AS BIGINT) AS days_present
FROM silver GROUP BY location_id
"""

MEASURE_REVISIONS_SQL = f"""
WITH bronze AS ({BRONZE_DAILY_WEATHER_SQL}),
kb AS (SELECT * FROM bronze WHERE weather_date IS NOT NULL AND location_id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY weather_date, location_id ORDER BY {VERSION_ORDER_SQL}) AS rn FROM kb),
long AS (
  SELECT weather_date, location_id, rn, m.measure, m.value
  FROM ranked, LATERAL (VALUES {", ".join(f"('{m}', {m})" for m in S.MEASURES)}) AS m(measure, value)
)
SELECT weather_date, location_id, measure,
  CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
  min(value) AS min_value, max(value) AS max_value, max(value) FILTER (WHERE rn = 1) AS latest_value
FROM long GROUP BY weather_date, location_id, measure
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) >= 2
"""
