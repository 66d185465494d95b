"""Silver: the newest version of each location and day, with its rain class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.functions.weather import precipitation_class
from pluvio.operators.dedup import keep_latest, newest_first, require_keys
from pluvio.plans.bronze import BRONZE_DAILY_WEATHER_SQL
from pluvio.plans.bronze import bronze_daily_weather, build_bronze

# Version order: newest ingestion, then greatest batch id as text, then
# greatest city; NULL ranks lowest in each.
VERSION_ORDER_COLUMNS = ["ingested_at", "batch_id", "city"]

# Remaining silver columns only break full ties, so rebuilds are
# deterministic; versions equal on all of them are identical silver rows.
TIE_BREAK_COLUMNS = [
    c
    for c in S.SILVER_COLUMNS
    if c not in VERSION_ORDER_COLUMNS and c not in S.SILVER_KEY and c != "precipitation_class"
]


def version_order() -> list[Column]:
    """Silver's ranking of the versions of one key, best first."""
    return newest_first(VERSION_ORDER_COLUMNS)


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """Latest classified observation per (weather_date, location_id)."""
    keyed = require_keys(bronze, S.SILVER_KEY)
    latest = keep_latest(keyed, S.SILVER_KEY, version_order(), TIE_BREAK_COLUMNS)
    return classify(latest)


def classify(latest: DataFrame) -> DataFrame:
    """Project winning bronze rows to silver columns with the rain class."""
    cols = {c: F.col(c) for c in S.SILVER_COLUMNS if c != "precipitation_class"}
    cols["precipitation_class"] = precipitation_class("precipitation_sum")
    return latest.select(*[cols[c].alias(c) for c in S.SILVER_COLUMNS])


def build_silver(raw: DataFrame) -> DataFrame:
    """Silver rows from raw lines (file_path, line_number, line)."""
    return silver_from_bronze(build_bronze(raw))


def silver_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver table of all landed raw lines."""
    return silver_from_bronze(bronze_daily_weather(spark, data_dir))


# DuckDB SQL stating silver over ``weather_raw_lines``, as an independent check.
VERSION_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in VERSION_ORDER_COLUMNS + TIE_BREAK_COLUMNS)

SILVER_ROWS_CTE = f"""
bronze AS ({BRONZE_DAILY_WEATHER_SQL}),
newest_version AS (
  SELECT DISTINCT ON (weather_date, location_id) *
  FROM bronze
  WHERE weather_date IS NOT NULL AND location_id IS NOT NULL
  ORDER BY weather_date, location_id, {VERSION_ORDER_SQL}
),
silver AS (
  SELECT {', '.join(c for c in S.SILVER_COLUMNS if c != 'precipitation_class')},
    CASE
      WHEN precipitation_sum = 0 THEN 'dry'
      WHEN precipitation_sum < 5 THEN 'light_rain'
      WHEN precipitation_sum < 20 THEN 'moderate_rain'
      ELSE 'heavy_rain'
    END AS precipitation_class
  FROM newest_version
)
"""

SILVER_DAILY_WEATHER_SQL = f"WITH {SILVER_ROWS_CTE} SELECT {', '.join(S.SILVER_COLUMNS)} FROM silver"
