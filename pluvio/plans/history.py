"""Gold by city as it stood after every ingestion run date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.functions.numeric import round_half_away
from pluvio.functions.weather import precipitation_class
from pluvio.operators.dedup import keep_latest, require_keys
from pluvio.plans.bronze import parse_raw_lines
from pluvio.plans.gold import RAINY_CLASSES
from pluvio.plans.incremental import run_date
from pluvio.plans.lineage import version_order_struct
from pluvio.plans.silver import TIE_BREAK_COLUMNS, version_order
from pluvio.session import fresh_folder
from pluvio.sources import tables

HISTORY_COLUMNS = ["run_date", *S.GOLD_CITY_COLUMNS]


def silver_periods(dated: DataFrame) -> DataFrame:
    """Every row that silver ever held, with the run dates [from_run, to_run) at which it held it.

    ``dated`` has bronze columns and run_date.  A version enters silver if it
    ranks above all versions of earlier runs, and stays until a later run beats
    it; ``to_run`` is NULL for rows that silver holds now.
    """
    per_run = keep_latest(require_keys(dated, S.SILVER_KEY), [*S.SILVER_KEY, "run_date"], version_order(), TIE_BREAK_COLUMNS)
    by_run = Window.partitionBy(*S.SILVER_KEY).orderBy("run_date")
    best_before = F.max(version_order_struct()).over(by_run.rowsBetween(Window.unboundedPreceding, -1))
    winners = per_run.withColumn("_before", best_before).where(F.col("_before").isNull() | (version_order_struct() > F.col("_before")))
    return winners.drop("_before").withColumn("to_run", F.lead("run_date").over(by_run)).withColumnRenamed("run_date", "from_run")


def covering_blocks(start: Column, end: Column, span: int) -> Column:
    """[start, end) cut into blocks (level, block) of 1, 2, 4, ... places, at most two of each length."""
    blocks = []
    for level in range(span.bit_length()):
        size = 1 << level
        left, right = F.ceil(start / size).cast("int"), F.floor(end / size).cast("int")
        for place, odd in ((left, left), (right - 1, right)):
            blocks.append(F.when((left < right) & (odd % 2 == 1), F.struct(F.lit(level).alias("level"), place.alias("block"))))
    return F.array_compact(F.array(*blocks))


def holding_blocks(place: Column, span: int) -> Column:
    """The blocks (level, block) of every length that hold ``place``."""
    return F.array(*[F.struct(F.lit(k).alias("level"), F.floor(place / (1 << k)).cast("int").alias("block")) for k in range(span.bit_length())])


def block_sums() -> list[Column]:
    """What the metrics of both gold tables need to know of the silver rows of one block."""
    rain = precipitation_class("precipitation_sum")
    return [
        F.min("weather_date").alias("first_day"),
        F.max("weather_date").alias("last_day"),
        F.count("*").alias("days"),
        F.sum("temperature_2m_mean").alias("mean_sum"),
        F.count("temperature_2m_mean").alias("mean_days"),
        F.max("temperature_2m_max").alias("hottest"),
        F.min("temperature_2m_min").alias("coldest"),
        F.sum("precipitation_sum").alias("rain"),
        F.sum("wind_speed_10m_max").alias("wind_sum"),
        F.count("wind_speed_10m_max").alias("wind_days"),
        F.max("wind_speed_10m_max").alias("wind_top"),
        F.count_if(rain == "dry").alias("dry"),
        F.count_if(rain == "heavy_rain").alias("heavy"),
        F.count_if(rain.isin(*RAINY_CLASSES)).alias("rainy"),
    ]


def city_metrics() -> list[Column]:
    """The metrics of gold by city from :func:`block_sums`."""
    return [
        F.min("first_day").alias("first_weather_date"),
        F.max("last_day").alias("last_weather_date"),
        F.sum("days").alias("total_days"),
        round_half_away(F.try_divide(F.sum("mean_sum"), F.sum("mean_days"))).alias("avg_temperature_celsius"),
        round_half_away(F.max("hottest")).alias("max_temperature_celsius"),
        round_half_away(F.min("coldest")).alias("min_temperature_celsius"),
        round_half_away(F.sum("rain")).alias("total_precipitation_mm"),
        round_half_away(F.try_divide(F.sum("wind_sum"), F.sum("wind_days"))).alias("avg_max_wind_speed_kmh"),
        F.sum("dry").alias("dry_days"),
        F.sum("heavy").alias("heavy_rain_days"),
    ]


def state_metrics() -> list[Column]:
    """The metrics of the daily state summary from :func:`block_sums`."""
    return [
        F.sum("days").alias("monitored_locations"),
        round_half_away(F.try_divide(F.sum("mean_sum"), F.sum("mean_days"))).alias("avg_temperature_celsius"),
        round_half_away(F.sum("rain")).alias("total_precipitation_mm"),
        round_half_away(F.max("wind_top")).alias("max_wind_speed_kmh"),
        F.sum("dry").alias("dry_locations"),
        F.sum("rainy").alias("rainy_locations"),
    ]


def city_history(dated: DataFrame) -> DataFrame:
    """One row per run date and group of gold by city.

    A period is cut into blocks of 1, 2, 4, ... days, at most two of each
    length, and metrics are summed per group and block.  The state at a run
    date is then the sum over the few blocks that hold that date, so no run
    date goes through all of silver again, and extremes need no undoing.
    """
    dates = dated.select("run_date").distinct()
    ends = dates.agg(F.min("run_date").alias("first"), F.max("run_date").alias("last")).first()
    span = (ends["last"] - ends["first"]).days + 1 if ends["first"] else 1
    first = F.lit(ends["first"]).cast("date")
    start = F.datediff("from_run", first)
    end = F.coalesce(F.datediff("to_run", first), F.lit(span))

    blocks = silver_periods(dated).select("*", F.inline(covering_blocks(start, end, span)))
    partial = blocks.groupBy(*S.GOLD_CITY_KEY, "level", "block").agg(*block_sums())
    holding = holding_blocks(F.datediff("run_date", first), span)
    return (
        partial.join(dates.select("run_date", F.inline(holding)), ["level", "block"])
        .groupBy("run_date", *S.GOLD_CITY_KEY)
        .agg(*city_metrics())
        .select(*HISTORY_COLUMNS)
    )


def gold_weather_by_city_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the history table to ``path`` (default: a fresh folder) and return it.

    Lines whose file path names no run date are left out.
    """
    path = path or fresh_folder(spark, "gold-history")
    staged = fresh_folder(spark, "dated-bronze")
    parsed = parse_raw_lines(tables.raw_lines(spark, data_dir)).where("reason is null")
    dated = parsed.withColumn("run_date", run_date(F.col("file_path"))).where("run_date is not null")
    dated.select("run_date", *S.BRONZE_COLUMNS).write.parquet(staged)
    city_history(spark.read.parquet(staged)).write.parquet(path)
    return spark.read.parquet(path)
