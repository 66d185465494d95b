"""Incremental maintenance of silver and gold, and point-in-time silver.

The stored silver and daily-state tables are partitioned by ``weather_date``
so that a merge or a backfill replaces only the day partitions it touches,
with Spark's dynamic partition overwrite: a partition's new files become
visible only when the job commits, and a failed job leaves the previous
table intact.  Results are staged with ``checkpoint()`` first, so a table is
never overwritten by a plan that still reads it.  Gold by city is stored in
buckets of locations; only locations whose silver rows changed are recomputed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.operators.dedup import keep_latest
from pluvio.plans.bronze import build_bronze
from pluvio.plans.gold import (
    GOLD_WEATHER_BY_CITY_SQL,
    GOLD_WEATHER_DAILY_STATE_SQL,
    gold_by_city_from_silver,
    gold_daily_state_from_silver,
)
from pluvio.functions.timefmt import wall_clock_literal
from pluvio.functions.weather import precipitation_class
from pluvio.plans.silver import (
    SILVER_DAILY_WEATHER_SQL,
    TIE_BREAK_COLUMNS,
    classify,
    silver_from_bronze,
    version_order,
)
from pluvio.session import fresh_folder, work_root
from pluvio.sources import tables

DEFAULT_CUTOFF = dt.datetime(2025, 1, 1)
DEFAULT_SPLIT = dt.date(2025, 1, 1)

#: Folders of stored gold by city; a refresh rewrites those of the locations it touches.
GOLD_CITY_BUCKETS = 64


def run_date(file_path: Column) -> Column:
    """The run date of a landed file: the ``dt=`` part of its path; NULL if it names none."""
    return F.regexp_extract(file_path, r"dt=(\d{4}-\d{2}-\d{2})", 1).try_cast("date")


def _staged(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder, cutting its lineage."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        work_root(spark)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- point in time


def silver_at(bronze: DataFrame, cutoff: dt.datetime | Column) -> DataFrame:
    """Silver as it stood at ``cutoff``: only versions ingested by then count."""
    c = cutoff if isinstance(cutoff, Column) else wall_clock_literal(cutoff)
    return silver_from_bronze(bronze.where(F.col("ingested_at").isNotNull() & (F.col("ingested_at") <= c)))


def change_feed(bronze: DataFrame, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """Silver rows inserted or changed between ingestion times t1 and t2.

    Both snapshots come out of one aggregation per key: ``max_by`` over
    silver's full version order picks the winner among versions ingested by
    t1 and, separately, by t2 (versions outside a snapshot have a NULL
    ordering and are skipped).  No join and one read of bronze; partial
    aggregation keeps a key with many versions from moving whole.  Columns
    compare with ``<=>``: NULL equals NULL, and Spark treats NaN as equal to
    NaN.
    """
    from pluvio.plans.lineage import version_order_struct

    c1 = wall_clock_literal(t1)
    c2 = wall_clock_literal(t2)
    keyed = bronze.where(
        F.col("weather_date").isNotNull() & F.col("location_id").isNotNull() & F.col("ingested_at").isNotNull()
    )
    fields = [c for c in S.SILVER_COLUMNS if c not in S.SILVER_KEY and c != "precipitation_class"]
    row = F.struct(*fields)
    order = version_order_struct()
    snaps = keyed.groupBy(*S.SILVER_KEY).agg(
        F.max_by(row, F.when(F.col("ingested_at") <= c1, order)).alias("o"),
        F.max_by(row, F.when(F.col("ingested_at") <= c2, order)).alias("n"),
    ).where(F.col("n").isNotNull())
    same = F.lit(True)
    for c in fields:
        same = same & F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    change = F.when(F.col("o").isNull(), F.lit("insert")).when(~same, F.lit("update"))
    out = snaps.select(
        *S.SILVER_KEY,
        change.alias("change_type"),
        F.col("o.ingested_at").alias("old_ingested_at"),
        F.col("n.ingested_at").alias("new_ingested_at"),
        precipitation_class(F.col("n.precipitation_sum")).alias("new_precipitation_class"),
    )
    return out.where(F.col("change_type").isNotNull())


# ---------------------------------------------------------------- silver store


def write_silver_store(silver: DataFrame, path: str) -> None:
    """Store silver partitioned by weather_date, replacing the days present all at once; large days are split over tasks."""
    tables.write_table(silver.hint("rebalance", "weather_date"), path, "weather_date")


def read_silver_store(spark: SparkSession, path: str, days: list[dt.date] | None = None) -> DataFrame:
    """Stored silver, or only its rows of some ``days``."""
    return tables.read_table(spark, path, days).select(*S.SILVER_COLUMNS)


def merge_into_silver(spark: SparkSession, path: str, incoming_bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert bronze versions into the stored silver table.

    For each key the incoming best version replaces the stored row only if it
    ranks higher by silver's order; new keys are inserted.  Only the day
    partitions that receive an incoming version are read and rewritten.
    Returns (won, after): the incoming versions that silver now holds, and all
    its rows of those days.  Merging the same versions again returns the same,
    so work that follows a merge can be repeated after a stop.
    """
    incoming = _staged(silver_from_bronze(incoming_bronze))
    merged = incoming
    if tables.table_exists(spark, path):
        days = [row[0] for row in incoming.select("weather_date").distinct().collect()]
        stored = read_silver_store(spark, path, days)
        merged = classify(
            keep_latest(stored.unionByName(incoming), S.SILVER_KEY, version_order(), TIE_BREAK_COLUMNS)
        )
    after = _staged(merged)
    write_silver_store(after, path)
    return after.intersect(incoming), after


# ---------------------------------------------------------------- gold by city store


def _location_bucket(location_id: str | Column) -> Column:
    return F.pmod(F.xxhash64(location_id), F.lit(GOLD_CITY_BUCKETS)).cast("int")


def write_gold_city_store(gold_city: DataFrame, path: str) -> None:
    """Store gold by city in buckets of locations (replacing only buckets present)."""
    bucketed = gold_city.withColumn("location_bucket", _location_bucket("location_id"))
    tables.write_table(bucketed.hint("rebalance", "location_bucket"), path, "location_bucket")


def read_gold_city_store(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_table(spark, path).select(*S.GOLD_CITY_COLUMNS)


def refresh_gold_city(spark: SparkSession, gold_path: str, silver: DataFrame, won: DataFrame) -> None:
    """Bring stored gold up to date after a merge whose winning versions are ``won``.

    All groups of the locations in ``won`` are recomputed from the current
    ``silver``, so a group that lost its last row disappears.  Other locations
    in the same buckets are carried over, other buckets are not touched.
    Without a stored table all of silver is summarised.
    """
    if not tables.table_exists(spark, gold_path):
        write_gold_city_store(gold_by_city_from_silver(silver), gold_path)
        return
    locations = _staged(won.select("location_id").distinct())
    buckets = [row[0] for row in locations.select(_location_bucket("location_id")).distinct().collect()]
    stored = tables.read_table(spark, gold_path, buckets).select(*S.GOLD_CITY_COLUMNS)
    recomputed = gold_by_city_from_silver(silver.join(locations, "location_id", "left_semi"))
    write_gold_city_store(_staged(stored.join(locations, "location_id", "left_anti").unionByName(recomputed)), gold_path)


# ---------------------------------------------------------------- daily state store


def write_state_store(gold_state: DataFrame, path: str) -> None:
    tables.write_table(gold_state.hint("rebalance", "weather_date"), path, "weather_date")


def backfill(
    spark: SparkSession, raw: DataFrame, silver_path: str, state_path: str, from_date: dt.date, to_date: dt.date
) -> DataFrame:
    """Recompute silver and the daily state summary for days in [from_date, to_date].

    All raw lines are parsed, but only versions of days in the range reach the
    window and the aggregation; only those day partitions are replaced.  Days
    outside the range keep their stored content.
    """
    in_range = F.col("weather_date").between(F.lit(from_date), F.lit(to_date))
    silver = _staged(silver_from_bronze(build_bronze(raw).where(in_range)))
    write_silver_store(silver, silver_path)
    state = _staged(gold_daily_state_from_silver(silver))
    write_state_store(state, state_path)
    return tables.read_table(spark, state_path).where(in_range).select(*S.GOLD_STATE_COLUMNS)


# ---------------------------------------------------------------- jobs


def silver_as_of(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Silver rebuilt from versions ingested at or before ``cutoff`` (UTC)."""
    return silver_at(build_bronze(tables.raw_lines(spark, data_dir)), cutoff)


def silver_change_feed(
    spark: SparkSession,
    data_dir: str,
    t1: dt.datetime = DEFAULT_CUTOFF,
    t2: dt.datetime = dt.datetime(2025, 7, 1),
) -> DataFrame:
    """Silver rows inserted or changed between ingestion times t1 and t2."""
    return change_feed(build_bronze(tables.raw_lines(spark, data_dir)), t1, t2)


def _split(raw: DataFrame, split: dt.date) -> tuple[DataFrame, DataFrame]:
    before = run_date(F.col("file_path")) < F.lit(split)
    return raw.where(before), raw.where(~before | run_date(F.col("file_path")).isNull())


def silver_upsert_merge(spark: SparkSession, data_dir: str, split: dt.date = DEFAULT_SPLIT) -> DataFrame:
    """Silver built from files before ``split``, then merged with all later files.

    Returns the final stored table, which equals silver over all lines.
    """
    raw = tables.raw_lines(spark, data_dir)
    early, late = _split(raw, split)
    path = f"{fresh_folder(spark, 'silver-merge')}/silver"
    write_silver_store(silver_from_bronze(build_bronze(early)), path)
    merge_into_silver(spark, path, build_bronze(late))
    return read_silver_store(spark, path)


def gold_city_incremental(spark: SparkSession, data_dir: str, split: dt.date = DEFAULT_SPLIT) -> DataFrame:
    """Gold by city refreshed only for groups the merge at ``split`` changed."""
    raw = tables.raw_lines(spark, data_dir)
    early, late = _split(raw, split)
    root = fresh_folder(spark, "gold-incremental")
    silver_path, gold_path = f"{root}/silver", f"{root}/gold_city"
    write_silver_store(silver_from_bronze(build_bronze(early)), silver_path)
    write_gold_city_store(gold_by_city_from_silver(read_silver_store(spark, silver_path)), gold_path)
    won, _ = merge_into_silver(spark, silver_path, build_bronze(late))
    refresh_gold_city(spark, gold_path, read_silver_store(spark, silver_path), won)
    return read_gold_city_store(spark, gold_path)


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    from_date: dt.date = dt.date(2024, 6, 1),
    to_date: dt.date = dt.date(2024, 6, 30),
) -> DataFrame:
    """Daily state rows of [from_date, to_date], rebuilt from all raw lines.

    The stored tables start from the files landed before ``from_date``; the
    backfill replaces only the days in the range.
    """
    raw = tables.raw_lines(spark, data_dir)
    early, _ = _split(raw, from_date)
    root = fresh_folder(spark, "backfill")
    silver_path, state_path = f"{root}/silver", f"{root}/gold_state"
    old_silver = silver_from_bronze(build_bronze(early))
    write_silver_store(old_silver, silver_path)
    write_state_store(gold_daily_state_from_silver(read_silver_store(spark, silver_path)), state_path)
    return backfill(spark, raw, silver_path, state_path, from_date, to_date)


# DuckDB SQL for silver at the default cutoff, as an independent check.
SILVER_AS_OF_SQL = SILVER_DAILY_WEATHER_SQL.replace(
    "WHERE weather_date IS NOT NULL AND location_id IS NOT NULL",
    "WHERE weather_date IS NOT NULL AND location_id IS NOT NULL "
    f"AND ingested_at IS NOT NULL AND ingested_at <= TIMESTAMP '{DEFAULT_CUTOFF:%Y-%m-%d %H:%M:%S}'",
)

# A merge at any split date and the incremental gold refresh end where a full
# rebuild does; the backfill returns the rebuilt days of its default range.
SILVER_UPSERT_MERGE_SQL = SILVER_DAILY_WEATHER_SQL
GOLD_CITY_INCREMENTAL_SQL = GOLD_WEATHER_BY_CITY_SQL
BACKFILL_DATE_RANGE_SQL = (
    f"SELECT * FROM ({GOLD_WEATHER_DAILY_STATE_SQL}) "
    "WHERE weather_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'"
)


def _change_feed_sql() -> str:
    from pluvio.plans.bronze import BRONZE_DAILY_WEATHER_SQL
    from pluvio.plans.silver import VERSION_ORDER_SQL

    t1, t2 = DEFAULT_CUTOFF, dt.datetime(2025, 7, 1)
    fields = [c for c in S.SILVER_COLUMNS if c not in S.SILVER_KEY and c != "precipitation_class"]
    differs = " OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in fields)

    def snapshot(cut: dt.datetime) -> str:
        return (
            "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY weather_date, location_id "
            f"ORDER BY {VERSION_ORDER_SQL}) AS rn FROM kb WHERE ingested_at <= TIMESTAMP '{cut:%Y-%m-%d %H:%M:%S}') "
            "WHERE rn = 1"
        )

    return f"""
WITH bronze AS ({BRONZE_DAILY_WEATHER_SQL}),
kb AS (SELECT * FROM bronze WHERE weather_date IS NOT NULL AND location_id IS NOT NULL AND ingested_at IS NOT NULL),
o AS ({snapshot(t1)}),
n AS ({snapshot(t2)})
SELECT n.weather_date, n.location_id,
  CASE WHEN o.location_id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
  o.ingested_at AS old_ingested_at, n.ingested_at AS new_ingested_at,
  CASE WHEN n.precipitation_sum = 0 THEN 'dry' WHEN n.precipitation_sum < 5 THEN 'light_rain'
       WHEN n.precipitation_sum < 20 THEN 'moderate_rain' ELSE 'heavy_rain' END AS new_precipitation_class
FROM n LEFT JOIN o ON n.weather_date = o.weather_date AND n.location_id = o.location_id
WHERE o.location_id IS NULL OR {differs}
"""


SILVER_CHANGE_FEED_SQL = _change_feed_sql()
