"""Corrections of published figures: what each ingestion run changed in the daily state summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.functions.weather import precipitation_class
from pluvio.operators.dedup import keep_latest, require_keys
from pluvio.plans.bronze import parse_raw_lines
from pluvio.plans.gold import gold_state_metrics
from pluvio.plans.silver import TIE_BREAK_COLUMNS, VERSION_ORDER_COLUMNS, version_order
from pluvio.session import fresh_folder
from pluvio.sources import tables

FIGURES = [c for c in S.GOLD_STATE_COLUMNS if c not in S.GOLD_STATE_KEY]


def stays_in_silver(versions: DataFrame, run: str, ranked_by: Sequence[str] = VERSION_ORDER_COLUMNS) -> DataFrame:
    """Every row that silver ever held, with the runs [from_run, to_run) in which it did.

    ``versions`` has bronze columns and ``run``, which orders the runs.  A
    version that only ties with silver's row by ``ranked_by`` does not replace it.
    """
    per_run = keep_latest(require_keys(versions, S.SILVER_KEY), [*S.SILVER_KEY, run], version_order(), TIE_BREAK_COLUMNS)
    by_run = Window.partitionBy(*S.SILVER_KEY).orderBy(run)
    rank = F.struct(*ranked_by)
    before = F.max(rank).over(by_run.rowsBetween(Window.unboundedPreceding, -1))
    winners = per_run.withColumn("before", before).where(F.col("before").isNull() | (rank > F.col("before"))).drop("before")
    return winners.withColumn("to_run", F.lead(run).over(by_run)).withColumnRenamed(run, "from_run")


def state_restatements(versions: DataFrame, run: str = "file_path") -> DataFrame:
    """One row per run, day, state, country and figure that the run changed.

    A group's figures can only change in runs that bring or take one of its
    rows.  These are numbered, and each row counts in those it lived through, so
    a run costs as much as the groups it touches.
    """
    folder = fresh_folder(versions.sparkSession, "silver-stays")
    stays_in_silver(versions, run).withColumn("precipitation_class", precipitation_class("precipitation_sum")).write.parquet(folder)
    stays = versions.sparkSession.read.parquet(folder)
    stays = stays.withColumn("group", F.to_json(F.struct(*S.GOLD_STATE_KEY)))
    changes = stays.select("group", *S.GOLD_STATE_KEY, F.explode(F.array("from_run", "to_run")).alias(run)).where(F.col(run).isNotNull()).distinct()
    series = Window.partitionBy("group").orderBy(run)
    changes = changes.withColumn("step", F.row_number().over(series))
    start = changes.select("group", F.col(run).alias("from_run"), F.col("step").alias("start"))
    end = changes.select("group", F.col(run).alias("to_run"), F.col("step").alias("end"))
    last = changes.groupBy("group").agg(F.max("step").alias("last"))
    lived = stays.join(start, ["group", "from_run"]).join(end, ["group", "to_run"], "left").join(last, "group")
    lived = lived.withColumn("step", F.explode(F.sequence("start", F.coalesce(F.col("end") - 1, "last"))))
    states = changes.join(lived.groupBy("group", "step").agg(*gold_state_metrics()), ["group", "step"], "left")

    old, new = (F.array(*[F.struct(F.lit(c).alias("figure"), value(c).cast("double").alias("value")) for c in FIGURES])
                for value in (lambda c: F.lag(c).over(series), F.col))
    compared = states.select(run, *S.GOLD_STATE_KEY, "step", F.arrays_zip(old.alias("old"), new.alias("new")).alias("pairs"))
    figures = compared.where("step > 1").select(run, *S.GOLD_STATE_KEY, F.explode("pairs").alias("pair"))
    changed = figures.where("not (pair.old.value <=> pair.new.value)")
    return changed.select(
        run, *S.GOLD_STATE_KEY, "pair.new.figure", F.col("pair.old.value").alias("old_value"), F.col("pair.new.value").alias("new_value")
    )


def daily_state_restatements(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the log of changed figures to ``path`` (default: a fresh folder) and return it.

    Runs are the landed files in order of their paths.
    """
    path = path or fresh_folder(spark, "restatements")
    versions = parse_raw_lines(tables.raw_lines(spark, data_dir)).where("reason is null")
    state_restatements(versions.select("file_path", *S.BRONZE_COLUMNS)).write.parquet(path)
    return spark.read.parquet(path)
