"""The scheduled build: all layers from raw lines, then the reports from stored gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio import schemas as S
from pluvio.plans.layers import build_layers
from pluvio.plans.reports import daily_state_report, warmest_cities
from pluvio.session import fresh_folder
from pluvio.sources import tables

WARMEST_CITIES, DAILY_STATE = "report_warmest_cities", "report_daily_state"


def build_with_reports(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Store every layer under ``root``, then both reports in their order.

    Each table is made from the stored one before it, and the reports read
    stored gold, so nothing is parsed or summarised twice.  A step that fails
    stops the build.  Returns (name, read_from, rows) per stored result.
    """
    layers = build_layers(spark, raw, root)
    reports = {name: f"{root}/reports/{name}" for name in (WARMEST_CITIES, DAILY_STATE)}
    tables.write_table(warmest_cities(tables.read_table(spark, layers.gold_city)), reports[WARMEST_CITIES])
    tables.write_table(daily_state_report(tables.read_table(spark, layers.gold_state)), reports[DAILY_STATE])
    stored = [
        (S.BRONZE_TABLE, "weather_raw_lines", layers.bronze),
        (S.SILVER_TABLE, S.BRONZE_TABLE, layers.silver),
        (S.GOLD_CITY_TABLE, S.SILVER_TABLE, layers.gold_city),
        (S.GOLD_STATE_TABLE, S.SILVER_TABLE, layers.gold_state),
        (WARMEST_CITIES, S.GOLD_CITY_TABLE, reports[WARMEST_CITIES]),
        (DAILY_STATE, S.GOLD_STATE_TABLE, reports[DAILY_STATE]),
    ]
    rows = [(name, source, tables.read_table(spark, path).count()) for name, source, path in stored]
    return spark.createDataFrame(rows, "name string, read_from string, rows bigint")


def build_layers_and_reports(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build and report from all landed raw lines into ``root`` (default: a fresh folder)."""
    return build_with_reports(spark, tables.raw_lines(spark, data_dir), root or fresh_folder(spark, "build"))
