"""Names, regions and coordinates of locations, with the days on which each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.operators.dedup import keep_latest, newest_first
from pluvio.plans.bronze import bronze_daily_weather
from pluvio.plans.silver import silver_from_bronze
from pluvio.session import fresh_folder

DESCRIPTION = ["city", "state", "country", "latitude", "longitude"]


def description_history(bronze: DataFrame) -> DataFrame:
    """(location_id, valid_from, valid_to, description columns), one row per period of a description.

    The newest version that a day of ingestion brought describes the location
    from that day on, until another description does; ``valid_to`` is the last
    day, NULL for the present one.  Versions without a location or an ingestion
    time are left out.
    """
    day = F.to_date("ingested_at")
    dated = bronze.where("location_id is not null and ingested_at is not null").withColumn("valid_from", day)
    order = newest_first(["ingested_at", "batch_id", *DESCRIPTION])
    daily = keep_latest(dated, ["location_id", "valid_from"], order)
    series = Window.partitionBy("location_id").orderBy("valid_from")
    now = F.struct(*DESCRIPTION)
    changed = daily.withColumn("before", F.lag(now).over(series)).where(F.col("before").isNull() | ~now.eqNullSafe(F.col("before")))
    until = F.date_sub(F.lead("valid_from").over(series), 1)
    return changed.select("location_id", "valid_from", until.alias("valid_to"), *DESCRIPTION)


def with_valid_description(days: DataFrame, history: DataFrame) -> DataFrame:
    """``days`` (weather_date, location_id) with the description valid on each day.

    Days before a location's first description get that one.  Both tables are
    sorted into one series per location, so no range of days is joined.
    """
    found = F.struct("valid_from", *DESCRIPTION)
    nothing = F.lit(None).cast(history.select(found.alias("d")).schema["d"].dataType)
    events = history.select("location_id", F.col("valid_from").alias("day"), F.lit(0).alias("asks"), found.alias("found"))
    asked = days.select("location_id", F.col("weather_date").alias("day"), F.lit(1).alias("asks"), nothing.alias("found"))
    series = Window.partitionBy("location_id").orderBy("day", "asks")
    latest = F.last("found", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.min("found").over(Window.partitionBy("location_id"))
    known = events.unionByName(asked).withColumn("found", F.coalesce(latest, first)).where("asks = 1")
    return known.select(F.col("day").alias("weather_date"), "location_id", "found.*")


def weather_with_valid_location(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Each silver day with the location's description valid then; stores the history at ``path``."""
    path = path or fresh_folder(spark, "location-history")
    bronze = bronze_daily_weather(spark, data_dir)
    description_history(bronze).write.parquet(path)
    return with_valid_description(silver_from_bronze(bronze), spark.read.parquet(path))
