"""A stored daily summary per state that answers any range of days.

Counts of different locations and medians of a range do not follow from those of
its days.  So each day keeps a bitmap of the locations that reported, numbered
once, and a sketch of its temperatures; both can be merged for any range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.plans.silver import silver_daily_weather
from pluvio.session import fresh_folder

GROUP = ["state", "country"]
#: Size of the temperature sketches: up to so many values are kept exactly, more with a rank error of about 0.2%.
SKETCH_SIZE = 2000


def store_daily_summary(silver: DataFrame, folder: str) -> None:
    """Write ``numbers``, ``reporting`` and ``measures`` under ``folder``.

    They hold each location's number, a bitmap of the reporting locations per
    day, group and block of numbers, and rows, precipitation and temperatures
    per day and group.
    """
    spark = silver.sparkSession
    numbers = silver.select("location_id").distinct().withColumn("number", F.row_number().over(Window.orderBy("location_id")))
    numbers.write.parquet(f"{folder}/numbers")
    numbered = silver.join(spark.read.parquet(f"{folder}/numbers"), "location_id")
    block = F.bitmap_bucket_number("number").alias("block")
    bits = numbered.groupBy("weather_date", *GROUP, block).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("locations"))
    bits.write.parquet(f"{folder}/reporting")
    known = F.when(~F.isnan("temperature_2m_mean"), F.col("temperature_2m_mean"))
    measures = silver.groupBy("weather_date", *GROUP).agg(
        F.count("*").alias("location_days"),
        F.sum("precipitation_sum").alias("precipitation"),
        F.count(known).alias("temperatures"),
        F.kll_sketch_agg_double(known, F.lit(SKETCH_SIZE)).alias("sketch"),
    )
    measures.write.parquet(f"{folder}/measures")


def range_summary(spark: SparkSession, folder: str, ranges: DataFrame) -> DataFrame:
    """One row per range and group with a stored day in it, without reading silver.

    ``ranges`` has (day, weather_date): the name of a range and each day in it.
    ``median_temperature`` is one of the values, NULL if there is none.
    """
    bits = spark.read.parquet(f"{folder}/reporting").join(ranges, "weather_date").groupBy("day", *GROUP, "block")
    counted = bits.agg(F.bitmap_count(F.bitmap_or_agg("locations")).alias("locations"))
    measures = spark.read.parquet(f"{folder}/measures").join(ranges, "weather_date").groupBy("day", *GROUP)
    merged = measures.agg(
        F.sum("location_days").alias("location_days"),
        F.sum("precipitation").alias("total_precipitation_mm"),
        F.sum("temperatures").alias("temperatures"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    median = F.when(F.col("temperatures") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)))
    described = merged.withColumn("median_temperature", median).drop("sketch", "temperatures")
    both = counted.drop("block").unionByName(described, allowMissingColumns=True)
    return both.groupBy("day", *GROUP).agg(
        F.sum("locations").alias("locations"),
        *[F.max(c).alias(c) for c in ("location_days", "total_precipitation_mm", "median_temperature")],
    )


def trailing_ranges(first: DataFrame, days: int) -> DataFrame:
    """For each calendar day of ``first`` (weather_date), from the least to the greatest, the ``days`` days that end on it."""
    ends = first.agg(F.min("weather_date").alias("a"), F.max("weather_date").alias("b")).where("a is not null")
    day = ends.select(F.explode(F.sequence("a", "b")).alias("day"))
    return day.select("day", F.explode(F.sequence(F.date_sub("day", days - 1), "day")).alias("weather_date"))


def state_trailing_summary(spark: SparkSession, data_dir: str, days: int = 30, folder: str | None = None) -> DataFrame:
    """Per day and state the locations, precipitation and median temperature of the ``days`` days ending then.

    The daily summary is stored in ``folder`` (default: a fresh one).
    """
    folder = folder or fresh_folder(spark, "daily-summary")
    staged = f"{folder}/silver"
    columns = ["weather_date", "location_id", *GROUP, "temperature_2m_mean", "precipitation_sum"]
    silver_daily_weather(spark, data_dir).select(*columns).write.parquet(staged)
    store_daily_summary(spark.read.parquet(staged), folder)
    ranges = trailing_ranges(spark.read.parquet(f"{folder}/measures"), days)
    return range_summary(spark, folder, ranges)
