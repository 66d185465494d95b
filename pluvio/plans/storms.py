"""Regional rain events: heavy-rain days of nearby locations, joined where they touch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.components import connected_components
from pluvio.operators.sphere import AXES, EARTH_RADIUS_KM, distance_km, with_place
from pluvio.plans.silver import silver_daily_weather
from pluvio.session import fresh_folder

HEAVY_RAIN_MM = 20
MAX_KM = 200.0
#: Parts of a cell along each axis.
PARTS = 4


def _near(beside: DataFrame, places: DataFrame, max_km: float) -> DataFrame:
    """Pairs (a, b) of the nodes in ``beside`` that have ``places`` (node, place) at most ``max_km`` apart."""
    a, b = (places.select(F.col("node").alias(f"{side}_node"), F.col("place").alias(side)) for side in "ab")
    near = beside.join(a, "a_node").join(b, "b_node").where(distance_km("a.", "b.") <= max_km)
    return near.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()


def rain_events(silver: DataFrame, max_km: float = MAX_KM) -> DataFrame:
    """One row per event, see :func:`regional_rain_events`.

    Locations in one cell of a grid are close enough to be linked anyway, so
    each cell and day is one node, however many locations it holds.  Between
    cells near each other one location of every small part is compared first.
    All locations are compared only where this leaves two cells apart, so dense
    regions don't pair each location with each.
    """
    heavy = silver.where(f"precipitation_sum >= {HEAVY_RAIN_MM} and not isnan(precipitation_sum)")
    for column in ("latitude", "longitude"):
        heavy = heavy.where(F.col(column).isNotNull() & ~F.isnan(column))
    reach = 2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-9)
    width = reach / math.sqrt(3) * (1 - 1e-6)
    cells = {axis: F.floor(F.col(axis) / width) for axis in AXES}
    part = F.struct(*[F.floor(F.col(axis) * PARTS / width).alias(axis) for axis in AXES])
    rows = with_place(heavy.select("weather_date", "location_id", "latitude", "longitude", "precipitation_sum"))
    rows = rows.withColumn("part", part).withColumns(cells)
    spark, folder = silver.sparkSession, fresh_folder(silver.sparkSession, "rain-events")
    rows.withColumn("node", F.struct("weather_date", *AXES)).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    nodes = rows.select("node", "weather_date", *AXES).distinct()
    around = nodes.select("node", F.explode(F.array(*[F.date_add("weather_date", d) for d in (0, 1)])).alias("weather_date"), *AXES)
    for axis in AXES:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 2, F.col(axis) + 2)))
    beside = around.alias("a").join(nodes.alias("b"), ["weather_date", *AXES]).where(F.col("a.node") < F.col("b.node"))
    beside.select(F.col("a.node").alias("a_node"), F.col("b.node").alias("b_node")).write.parquet(f"{folder}/beside")
    beside = spark.read.parquet(f"{folder}/beside")

    place = F.struct("latitude", "longitude")
    some = rows.groupBy("node", "part").agg(F.min(place).alias("place")).select("node", "place")
    _near(beside, some, max_km).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    roots = connected_components(links)
    for side in "ab":
        own = roots.select(F.col("node").alias(f"{side}_node"), F.col("root").alias(f"{side}_root"))
        beside = beside.join(own, f"{side}_node", "left").withColumn(f"{side}_root", F.coalesce(f"{side}_root", f"{side}_node"))
    links = links.union(_near(beside.where("a_root <> b_root"), rows.select("node", place.alias("place")).distinct(), max_km))

    rooted = rows.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    return (
        rooted.groupBy("root")
        .agg(
            F.min(F.struct("weather_date", "location_id")).alias("first"),
            F.max("weather_date").alias("end_date"),
            F.count_distinct("location_id").alias("locations"),
            F.count("*").alias("location_days"),
            F.sum("precipitation_sum").alias("total_precipitation_mm"),
        )
        .select(
            F.col("first.weather_date").alias("start_date"),
            F.col("first.location_id").alias("first_location_id"),
            "end_date",
            "locations",
            "location_days",
            "total_precipitation_mm",
        )
    )


def regional_rain_events(spark: SparkSession, data_dir: str, max_km: float = MAX_KM) -> DataFrame:
    """Sets of heavy-rain days that hang together: at most a day apart and ``max_km`` away from the next.

    Gives each event's days, locations and precipitation, and its first location.
    """
    return rain_events(silver_daily_weather(spark, data_dir), max_km)
