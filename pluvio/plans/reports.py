"""Sorted reports over the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.plans.gold import gold_weather_by_city, gold_weather_daily_state


def warmest_cities(gold_city: DataFrame) -> DataFrame:
    """All gold-by-city rows, warmest average first; NULL last, NaN first."""
    return gold_city.orderBy(F.col("avg_temperature_celsius").desc_nulls_last())


def daily_state_report(gold_state: DataFrame) -> DataFrame:
    """All daily-state rows, newest day first, states in binary order, NULL last."""
    return gold_state.orderBy(F.col("weather_date").desc_nulls_last(), F.col("state").asc_nulls_last())


def report_warmest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which locations were warmest, over all history."""
    return warmest_cities(gold_weather_by_city(spark, data_dir))


def report_daily_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily state summary, newest day first."""
    return daily_state_report(gold_weather_daily_state(spark, data_dir))
