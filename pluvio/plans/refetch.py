"""Requests that would fill the gaps of silver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.functions.numeric import is_missing
from pluvio.plans.ingest import request_url
from pluvio.plans.silver import silver_daily_weather
from pluvio.sources import tables


def plan_refetch(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """One request per location and run of days that are missing or incomplete.

    The calendar spans all of silver.  A day is complete when all six measures
    are known.  Every location gets a complete day just before and just after
    the calendar; the gaps are then what lies between neighbouring complete
    days, in one window per location.  Names of a location don't matter, each
    of its coordinates is planned once.
    """
    places = catalog.where("latitude is not null and longitude is not null")
    places = places.select("location_id", "latitude", "longitude").distinct()
    calendar = silver.agg(F.min("weather_date").alias("first"), F.max("weather_date").alias("last")).first()
    bounds = F.array(F.date_sub(F.lit(calendar["first"]).cast("date"), 1), F.date_add(F.lit(calendar["last"]).cast("date"), 1))
    ends = places.select("location_id").distinct().select("location_id", F.explode(bounds).alias("day"))
    complete = ~reduce(lambda a, b: a | b, [is_missing(m) for m in S.MEASURES])
    days = silver.where(complete).select("location_id", F.col("weather_date").alias("day")).unionByName(ends)
    following = F.lead("day").over(Window.partitionBy("location_id").orderBy("day"))
    gaps = days.withColumn("next", following).where(F.datediff("next", "day") > 1)
    gaps = gaps.select("location_id", F.date_add("day", 1).alias("start_date"), F.date_sub("next", 1).alias("end_date"))
    return places.join(gaps, "location_id").select(
        "location_id",
        "latitude",
        "longitude",
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).alias("days"),
        request_url(F.col("latitude"), F.col("longitude"), F.col("start_date"), F.col("end_date")).alias("request_url"),
    )


def gap_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan requests for every missing or incomplete day of every catalog location."""
    return plan_refetch(silver_daily_weather(spark, data_dir), tables.locations(spark, data_dir))
