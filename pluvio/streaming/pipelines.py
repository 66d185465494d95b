"""Streaming jobs: bronze loading, silver upserts, gold maintenance, checks.

Every job takes a streaming DataFrame of raw lines (file_path, split_start,
line), as ``streaming.sources.raw_file_stream`` gives it, and writes through
``foreachBatch``.  Writes are keyed by the micro-batch id or by the day
partitions a batch touches and use dynamic partition overwrite, so a batch
replayed after a failure rewrites the same data instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvio import schemas as S
from pluvio.plans.bronze import bronze_from_parsed, build_bronze, parse_raw_lines, quarantine_from_parsed
from pluvio.plans.gold import gold_daily_state_from_silver
from pluvio.plans.incremental import (
    _staged,
    merge_into_silver,
    read_silver_store,
    refresh_gold_city,
    write_state_store,
)
from pluvio.sources import fs, tables
from pluvio.sources.lines import number_lines

BATCH_COLUMN = "micro_batch"


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own partition, replacing a replay."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Rows written by :func:`_write_batch`, without the batch column."""
    return spark.read.parquet(path).select(*columns)


# ---------------------------------------------------------------- bronze


def raw_to_bronze(
    lines: DataFrame, bronze_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each new file's bronze rows and quarantine its rejected lines."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _staged(parse_raw_lines(number_lines(batch)))
        _write_batch(bronze_from_parsed(parsed), bronze_path, batch_id)
        _write_batch(quarantine_from_parsed(parsed), quarantine_path, batch_id)

    return _start(lines, handle, checkpoint, available_now)


# ---------------------------------------------------------------- silver and gold


def _bronze_of(batch: DataFrame) -> DataFrame:
    """Bronze rows of a batch; they don't hold line numbers, so none are counted."""
    return build_bronze(batch.withColumn("line_number", F.lit(None).cast("bigint")))


def silver_upserts(lines: DataFrame, silver_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the stored silver table current: each batch's versions are merged.

    A late version wins or loses by ingestion order, exactly as in a full
    rebuild, whatever order files arrive in; none is dropped for being late.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into_silver(batch.sparkSession, silver_path, _bronze_of(batch))

    return _start(lines, handle, checkpoint, available_now)


def gold_daily_state_stream(
    lines: DataFrame, silver_path: str, state_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain silver and the daily state summary; only touched days are recomputed.

    After a batch is merged into silver, the summary of each day the batch
    touched is recomputed from that day's silver rows and its partition
    replaced, so superseded versions stop counting and emptied groups vanish.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _, after = merge_into_silver(batch.sparkSession, silver_path, _bronze_of(batch))
        write_state_store(gold_daily_state_from_silver(after), state_path)

    return _start(lines, handle, checkpoint, available_now)


def gold_by_city_stream(
    lines: DataFrame, silver_path: str, gold_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain silver and gold by city; only locations whose rows changed are recomputed.

    A batch repeated after a stop recomputes the same locations, also when it
    had already reached silver.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        won, _ = merge_into_silver(spark, silver_path, _bronze_of(batch))
        refresh_gold_city(spark, gold_path, read_silver_store(spark, silver_path), won)

    return _start(lines, handle, checkpoint, available_now)


# ---------------------------------------------------------------- checks


def check_counts_stream(
    lines: DataFrame,
    rules: list[Mapping],
    silver_path: str,
    counts_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep running failure counts of bronze and silver checks.

    Bronze rows never change once loaded, so each batch's bronze counts are
    written under its batch id and summed.  Silver rows change as versions
    are merged, so after each merge the per-day partial results of the silver
    rules (null counts and the distinct values outside the accepted list)
    are recomputed for the touched days only.
    """
    bronze_rules = [r for r in rules if r["table_name"] == S.BRONZE_TABLE]
    silver_rules = [r for r in rules if r["table_name"] == S.SILVER_TABLE]

    def partials(df: DataFrame, rs: list[Mapping], key_cols: list[str]) -> DataFrame:
        parts = []
        for r in rs:
            col = F.col(r["column_name"])
            rid = F.lit(int(r["rule_id"])).cast("bigint").alias("rule_id")
            if r["check_name"] == "not_null":
                p = df.groupBy(*key_cols).agg(F.count_if(col.isNull()).alias("nulls"))
                parts.append(p.select(*key_cols, rid, "nulls", F.lit(None).cast("string").alias("value")))
            elif r["check_name"] == "accepted_values":
                vals = list(r["accepted_values"] or [])
                c = col.cast("string")
                p = df.where(c.isNotNull() & ~c.isin(*vals)).select(*key_cols, c.alias("value")).distinct()
                parts.append(p.select(*key_cols, rid, F.lit(0).cast("bigint").alias("nulls"), "value"))
            elif r["check_name"] == "unique":
                p = df.where(col.isNotNull()).select(*key_cols, col.cast("string").alias("value"))
                parts.append(p.select(*key_cols, rid, F.lit(0).cast("bigint").alias("nulls"), "value"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bronze = _staged(_bronze_of(batch))
        if bronze_rules:
            _write_batch(partials(bronze, bronze_rules, []), f"{counts_path}/bronze", batch_id)
        _, after = merge_into_silver(spark, silver_path, bronze)
        if silver_rules:
            # A row without a rule for every day replaces the day's old partials even when nothing fails now.
            clean = after.select("weather_date").distinct().selectExpr(
                "weather_date", "CAST(NULL AS BIGINT) AS rule_id", "0L AS nulls", "CAST(NULL AS STRING) AS value"
            )
            write_state_store(partials(after, silver_rules, ["weather_date"]).unionByName(clean), f"{counts_path}/silver")

    return _start(lines, handle, checkpoint, available_now)


def check_counts(spark: SparkSession, rules: DataFrame, counts_path: str) -> DataFrame:
    """Current failure counts, one row per bronze or silver rule."""
    parts = []
    columns = ["rule_id", "nulls", "value"]
    if fs.exists(spark, f"{counts_path}/bronze"):
        parts.append(spark.read.parquet(f"{counts_path}/bronze").select(*columns))
    if tables.table_exists(spark, f"{counts_path}/silver"):
        parts.append(tables.read_table(spark, f"{counts_path}/silver").select(*columns))
    checked = rules.where(F.col("table_name").isin(S.BRONZE_TABLE, S.SILVER_TABLE)).select(
        F.col("rule_id").cast("bigint").alias("rule_id"), "table_name", "column_name", "check_name", "severity"
    )
    if not parts:
        totals = spark.createDataFrame([], "rule_id bigint, failures bigint")
    else:
        allp = parts[0]
        for p in parts[1:]:
            allp = allp.unionByName(p)
        per_value = allp.groupBy("rule_id", "value").agg(F.sum("nulls").alias("nulls"), F.count(F.lit(1)).alias("n"))
        kinds = checked.select("rule_id", "check_name")
        joined = per_value.join(kinds, "rule_id")
        failures = (
            F.when(F.col("check_name") == "not_null", F.col("nulls"))
            .when(F.col("check_name") == "accepted_values", F.when(F.col("value").isNotNull(), 1).otherwise(0))
            .otherwise(F.when(F.col("value").isNotNull() & (F.col("n") > 1), 1).otherwise(0))
        )
        totals = joined.groupBy("rule_id").agg(F.sum(failures).cast("bigint").alias("failures"))
    report = checked.join(totals, "rule_id", "left").withColumn(
        "failures", F.coalesce(F.col("failures"), F.lit(0).cast("bigint"))
    )
    return report.withColumn("passed", F.col("failures") == 0)


# ---------------------------------------------------------------- event time


def late_data_daily_state(lines: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Daily state summary aggregated in event time with a lateness bound.

    The event time of a version is its observed day.  The watermark trails
    the newest observed day by ``lateness``; versions of days behind it are
    dropped.  Per location and day the newest version (by ingestion, batch
    id and city) is kept, then summarised per day, state and country.  In
    append mode a day's rows are emitted once the watermark passes it.
    """
    from pluvio.functions.numeric import round_half_away
    from pluvio.functions.weather import precipitation_class

    bronze = _bronze_of(lines).where(F.col("weather_date").isNotNull() & F.col("location_id").isNotNull())
    timed = bronze.withColumn("event_time", F.col("weather_date").cast("timestamp")).withWatermark(
        "event_time", lateness
    )
    order = F.struct(F.col("ingested_at"), F.col("batch_id"), F.col("city"))
    latest = timed.groupBy("event_time", "location_id").agg(
        F.max_by(F.struct(*[c for c in S.BRONZE_COLUMNS if c != "location_id"]), order).alias("v")
    )
    flat = latest.select("event_time", "location_id", "v.*").withColumn(
        "precipitation_class", precipitation_class("precipitation_sum")
    )
    summary = flat.groupBy("event_time", "state", "country").agg(
        F.count("location_id").alias("monitored_locations"),
        round_half_away(F.avg("temperature_2m_mean")).alias("avg_temperature_celsius"),
        round_half_away(F.sum("precipitation_sum")).alias("total_precipitation_mm"),
        round_half_away(F.max("wind_speed_10m_max")).alias("max_wind_speed_kmh"),
        F.count_if(F.col("precipitation_class") == "dry").alias("dry_locations"),
        F.count_if(F.col("precipitation_class").isin("moderate_rain", "heavy_rain")).alias("rainy_locations"),
    )
    return summary.select(F.to_date("event_time").alias("weather_date"), *S.GOLD_STATE_COLUMNS[1:])

