"""Publishing the daily state summary for downstream readers.

The summary is written as a folder partitioned by country and month.  With
dynamic partition overwrite only the partitions present in the new data are
replaced, and each partition's files are moved into place when the job
commits, so a reader never sees a half-written partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.functions.timefmt import month_start
from pluvio.plans.gold import GOLD_WEATHER_DAILY_STATE_SQL, gold_weather_daily_state
from pluvio.session import fresh_folder

PARTITIONS = ["country_key", "month"]


def country_key(country: Column) -> Column:
    """Folder name of a country: told apart from NULL, and never read back as a number."""
    return F.coalesce(F.concat(F.lit("is-"), country), F.lit("null"))


def publish_partitions(gold_state: DataFrame, folder: str) -> DataFrame:
    """Write gold rows partitioned by country and month; one report row per partition written.

    NULL and empty countries have partitions of their own, and the country
    itself stays in the files.  The rows are staged first, so the report
    (country, month, rows, location_days) describes exactly what was written.
    Large partitions are split over several tasks.
    """
    spark = gold_state.sparkSession
    staged = f"{fresh_folder(spark, 'publish')}/rows"
    gold_state.select(*S.GOLD_STATE_COLUMNS).write.parquet(staged)
    rows = spark.read.parquet(staged).withColumn("month", month_start("weather_date"))
    (
        rows.withColumn("country_key", country_key(F.col("country")))
        .hint("rebalance", *PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(folder)
    )
    return rows.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("monitored_locations").cast("bigint").alias("location_days"),
    )


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The published gold rows with their original columns."""
    return spark.read.parquet(folder).select(*S.GOLD_STATE_COLUMNS)


def publish_gold_partitions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the daily state summary into ``folder`` (default: a fresh folder)."""
    target = folder or f"{fresh_folder(spark, 'publish')}/gold_weather_daily_state"
    return publish_partitions(gold_weather_daily_state(spark, data_dir), target)


# DuckDB SQL for the publish report, as an independent check.
PUBLISH_GOLD_PARTITIONS_SQL = f"""
SELECT country, CAST(date_trunc('month', weather_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS rows,
  CAST(sum(monitored_locations) AS BIGINT) AS location_days
FROM ({GOLD_WEATHER_DAILY_STATE_SQL}) GROUP BY 1, 2
"""
