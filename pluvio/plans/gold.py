"""Gold summaries of silver: per location, and per day, state and country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.functions.numeric import round_half_away
from pluvio.plans.silver import SILVER_ROWS_CTE, silver_daily_weather

# Classes counted as rainy in the daily state summary; light rain is neither
# dry nor rainy.
RAINY_CLASSES = ["moderate_rain", "heavy_rain"]


def gold_by_city_from_silver(silver: DataFrame) -> DataFrame:
    """Ten metrics per (location_id, city, state, country) over all history.

    NULL is a group value, text compares exactly, so a renamed city gets its
    own row.  Aggregates skip NULL; NaN makes a mean, sum or max NaN.  One
    hash aggregate with map-side partial aggregation: a location holding a
    large share of rows is reduced to one partial row per map task.
    """
    out = silver.groupBy(*S.GOLD_CITY_KEY).agg(
        F.min("weather_date").alias("first_weather_date"),
        F.max("weather_date").alias("last_weather_date"),
        F.count(F.lit(1)).alias("total_days"),
        round_half_away(F.avg("temperature_2m_mean")).alias("avg_temperature_celsius"),
        round_half_away(F.max("temperature_2m_max")).alias("max_temperature_celsius"),
        round_half_away(F.min("temperature_2m_min")).alias("min_temperature_celsius"),
        round_half_away(F.sum("precipitation_sum")).alias("total_precipitation_mm"),
        round_half_away(F.avg("wind_speed_10m_max")).alias("avg_max_wind_speed_kmh"),
        F.count_if(F.col("precipitation_class") == "dry").alias("dry_days"),
        F.count_if(F.col("precipitation_class") == "heavy_rain").alias("heavy_rain_days"),
    )
    return out.select(*S.GOLD_CITY_COLUMNS)


def gold_state_metrics() -> list[Column]:
    """The metrics of one day and state, as aggregates of its silver rows."""
    return [
        F.count("location_id").alias("monitored_locations"),
        round_half_away(F.avg("temperature_2m_mean")).alias("avg_temperature_celsius"),
        round_half_away(F.sum("precipitation_sum")).alias("total_precipitation_mm"),
        round_half_away(F.max("wind_speed_10m_max")).alias("max_wind_speed_kmh"),
        F.count_if(F.col("precipitation_class") == "dry").alias("dry_locations"),
        F.count_if(F.col("precipitation_class").isin(*RAINY_CLASSES)).alias("rainy_locations"),
    ]


def gold_daily_state_from_silver(silver: DataFrame) -> DataFrame:
    """Six metrics per (weather_date, state, country).

    ``monitored_locations`` is the exact number of distinct location_id.
    Silver holds one row per (weather_date, location_id) with a non-null
    location_id, and weather_date is a grouping key, so within a group every
    row has a different location_id: counting rows is the exact distinct
    count and avoids the second shuffle a distinct aggregate needs.
    """
    return silver.groupBy(*S.GOLD_STATE_KEY).agg(*gold_state_metrics()).select(*S.GOLD_STATE_COLUMNS)


def gold_weather_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-location summary of all silver history."""
    return gold_by_city_from_silver(silver_daily_weather(spark, data_dir))


def gold_weather_daily_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, state and country summary of silver."""
    return gold_daily_state_from_silver(silver_daily_weather(spark, data_dir))


# DuckDB SQL stating both gold tables over ``weather_raw_lines``, as an
# independent check; ``+ 0.0`` turns a rounded -0.0 into 0.0.
def _r(expr: str) -> str:
    return f"round(({expr}) * 100) / 100 + 0.0"


GOLD_WEATHER_BY_CITY_SQL = f"""
WITH {SILVER_ROWS_CTE}
SELECT location_id, city, state, country,
  min(weather_date) AS first_weather_date, max(weather_date) AS last_weather_date,
  CAST(count(*) AS BIGINT) AS total_days,
  {_r('avg(temperature_2m_mean)')} AS avg_temperature_celsius,
  {_r('max(temperature_2m_max)')} AS max_temperature_celsius,
  {_r('min(temperature_2m_min)')} AS min_temperature_celsius,
  {_r('sum(precipitation_sum)')} AS total_precipitation_mm,
  {_r('avg(wind_speed_10m_max)')} AS avg_max_wind_speed_kmh,
  CAST(count(*) FILTER (WHERE precipitation_class = 'dry') AS BIGINT) AS dry_days,
  CAST(count(*) FILTER (WHERE precipitation_class = 'heavy_rain') AS BIGINT) AS heavy_rain_days
FROM silver GROUP BY location_id, city, state, country
"""

GOLD_WEATHER_DAILY_STATE_SQL = f"""
WITH {SILVER_ROWS_CTE}
SELECT weather_date, state, country,
  CAST(count(DISTINCT location_id) AS BIGINT) AS monitored_locations,
  {_r('avg(temperature_2m_mean)')} AS avg_temperature_celsius,
  {_r('sum(precipitation_sum)')} AS total_precipitation_mm,
  {_r('max(wind_speed_10m_max)')} AS max_wind_speed_kmh,
  CAST(count(*) FILTER (WHERE precipitation_class = 'dry') AS BIGINT) AS dry_locations,
  CAST(count(*) FILTER (WHERE precipitation_class IN ('moderate_rain', 'heavy_rain')) AS BIGINT) AS rainy_locations
FROM silver GROUP BY weather_date, state, country
"""
