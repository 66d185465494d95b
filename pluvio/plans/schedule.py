"""The daily schedule: runs are fetched, landed, archived, merged into all tables and checked.

All runs that are due are brought in together, as one batch, with the results
of taking them one after another: each table also keeps its rows by run, so its
state after every run can be read and is checked.  Every step stores its result
before the next begins, and an error stops the schedule there: started again, it
goes on with that batch and repeats no fetch whose records have landed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.functions.timefmt import utc_wall_clock
from pluvio.plans import fetching, incremental, ingest, run_states
from pluvio.plans.bronze import parse_raw_lines
from pluvio.plans.gold import gold_daily_state_from_silver
from pluvio.plans.history import city_metrics, state_metrics
from pluvio.plans.layers import Layers, run_checks
from pluvio.session import fresh_folder
from pluvio.sources import http, tables
from pluvio.sources.archive import archive_raw_files

SUCCEEDED, FETCH_FAILED, CHECKS_FAILED = "succeeded", "fetch_failed", "checks_failed"
LOG_COLUMNS = ["run_id", "run_at", "status", "records", "new_days", "replaced_days", "failed_rules"]
_RUN_DDL = "run string, run_id string, run_micros bigint"
_OUTCOME_DDL = (
    f"{_RUN_DDL}, status string, records bigint, new_days bigint, "
    "replaced_days bigint, failed_rules array<bigint>, landed_at string, reason string, batch string"
)


def runs_in_order(requests: DataFrame) -> list[Row]:
    """(run, run_id, run_micros) of every run, oldest first; ``run`` names its folders and partitions."""
    start = F.date_format(utc_wall_clock(F.col("run_at")), "yyyyMMddHHmmss")
    runs = requests.groupBy("run_id").agg(F.min("run_at").alias("run_at"))
    named = runs.withColumn("run", F.concat_ws("-", start, F.substring(F.sha2("run_id", 256), 1, 16)))
    return named.orderBy("run_at", "run_id").select("run", "run_id", F.unix_micros("run_at").alias("run_micros")).collect()


def land_batch(requests: DataFrame, transport: http.Transport, root: str, batch: str) -> DataFrame:
    """Fetch the ``requests`` of a batch and land every run whose requests all succeeded; return (run, reason) of the others.

    ``run_id`` holds the run's name.  Runs that have landed are not fetched again.
    """
    spark, landing, failures = requests.sparkSession, f"{root}/landing/{batch}", f"{root}/failed_runs/{batch}"
    if not tables.table_exists(spark, failures):
        landed = ingest.landed_runs(spark, landing)
        due = requests.where(~F.col("run_id").isin(*landed)) if landed else requests
        report = fetching.ingest_live(due, transport, f"{root}/fetched/{batch}-{uuid.uuid4().hex}", landing)
        tables.write_table(report.where("not succeeded").select(F.col("run_id").alias("run"), "reason"), failures)
    return tables.read_table(spark, failures)


def _landed_lines(spark: SparkSession, landing: str, batch: str) -> DataFrame:
    """Raw lines of a batch, with its name in front of their file path."""
    if not ingest.landed_runs(spark, landing):  # every answer was empty
        return spark.createDataFrame([], "file_path string, line_number bigint, line string")
    return ingest.read_landed(spark, landing).withColumn("file_path", F.concat(F.lit(f"{batch}/"), "file_path"))


def _run_of(file_path: str) -> Column:
    return F.regexp_extract(file_path, "/run_id=([^/]+)/", 1)


def update_layers(spark: SparkSession, raw: DataFrame, runs: DataFrame, layers: Layers, batch: str) -> dict[str, DataFrame]:
    """Bring all four tables up to date with the raw lines of ``runs`` (run, run_number); return their rows by run.

    Silver's rows by run are stored before silver changes, so a repeated batch reports the same.
    """
    parsed = parse_raw_lines(raw).where("reason is null").withColumn("run", _run_of("file_path"))
    bronze = parsed.join(runs.select("run", "run_number"), "run").select(*S.BRONZE_COLUMNS, "run", "run_number")
    tables.write_table(bronze.withColumn("batch", F.lit(batch)), layers.bronze, "batch")
    incoming = tables.read_table(spark, layers.bronze, [batch])

    states, last = f"{layers.root}/states/{batch}", runs.count()
    if not tables.table_exists(spark, f"{states}/silver"):
        versions = incoming.select(*[c for c in S.SILVER_COLUMNS if c != "precipitation_class"], "run_number")
        if tables.table_exists(spark, layers.silver):
            stored = incremental.read_silver_store(spark, layers.silver).drop("precipitation_class")
            versions = versions.unionByName(stored.withColumn("run_number", F.lit(0)))
        tables.write_table(run_states.silver_periods(versions), f"{states}/silver")
    silver = tables.read_table(spark, f"{states}/silver")
    won, touched_days = incremental.merge_into_silver(spark, layers.silver, incoming.select(*S.BRONZE_COLUMNS))

    incremental.refresh_gold_city(spark, layers.gold_city, incremental.read_silver_store(spark, layers.silver), won)
    tables.write_table(run_states.summary_periods(silver, S.GOLD_CITY_KEY, city_metrics(), last), f"{states}/gold_city")
    incremental.write_state_store(gold_daily_state_from_silver(touched_days), layers.gold_state)
    incremental.write_state_store(run_states.summary_periods(silver, S.GOLD_STATE_KEY, state_metrics(), last), f"{states}/gold_state")

    arrived = F.when(F.col("batch") == batch, F.col("run_number")).otherwise(0)
    return {
        S.BRONZE_TABLE: tables.read_table(spark, layers.bronze).withColumns({"from_run": arrived, "to_run": F.lit(None).cast("int")}),
        S.SILVER_TABLE: silver,
        S.GOLD_CITY_TABLE: tables.read_table(spark, f"{states}/gold_city"),
        S.GOLD_STATE_TABLE: tables.read_table(spark, f"{states}/gold_state"),
    }


def run_batch(runs: DataFrame, requests: DataFrame, transport: http.Transport, rules: DataFrame, root: str, batch: str) -> DataFrame:
    """Take ``runs`` (run, run_id, run_micros, run_number) from their ``requests`` to checked tables under ``root``.

    Returns how each ended.  A run with a failed request changes no table.
    """
    spark, landing = requests.sparkSession, f"{root}/landing/{batch}"
    named = requests.join(runs.select("run_id", "run"), "run_id").withColumn("run_id", F.col("run")).drop("run")
    failed = land_batch(named, transport, root, batch)
    raw = _landed_lines(spark, landing, batch)
    archived = archive_raw_files(raw, f"{root}/archive", f"{root}/archived/{batch}")
    records = archived.groupBy(_run_of("file_path").alias("run")).agg(F.sum("lines").alias("records"))

    layers = Layers(f"{root}/warehouse")
    states = update_layers(spark, raw, runs, layers, batch)
    run_checks(spark, rules, layers, fail_on_error=False)
    failures = run_states.failed_rules(states, rules, runs)
    changes = states[S.SILVER_TABLE].where("from_run > 0").groupBy(F.col("from_run").alias("run_number"))
    changes = changes.agg(F.count_if(F.col("change") == "new").alias("new_days"), F.count_if(F.col("change") == "replaced").alias("replaced_days"))

    errors = [r[0] for r in rules.where("severity = 'error'").select(F.col("rule_id").cast("long")).collect()]
    ended = runs.join(failed.withColumn("failed", F.lit(True)), "run", "left")
    for found, key in ((records, "run"), (changes, "run_number"), (failures, "run_number")):
        ended = ended.join(found, key, "left")
    fetched, none = F.col("failed").isNull(), F.array().cast("array<bigint>")
    ended = ended.withColumn("failed_rules", F.when(fetched, F.coalesce("failed_rules", none)))
    broken = F.exists("failed_rules", lambda rule: rule.isin(*errors))
    unmet = F.when(F.size("failed_rules") > 0, F.concat(F.lit("failed checks: "), F.array_join(F.col("failed_rules").cast("array<string>"), ", ")))
    return ended.select(
        "run",
        "run_id",
        "run_micros",
        F.when(~fetched, FETCH_FAILED).when(broken, CHECKS_FAILED).otherwise(SUCCEEDED).alias("status"),
        *[F.when(fetched, F.coalesce(c, F.lit(0))).otherwise(0).cast("long").alias(c) for c in ("records", "new_days", "replaced_days")],
        "failed_rules",
        F.when(fetched, F.concat(F.lit(f"{landing}/run_id="), "run")).alias("landed_at"),
        F.when(fetched, unmet).otherwise(F.col("reason")).alias("reason"),
        F.lit(batch).alias("batch"),
    )


def run_schedule(requests: DataFrame, transport: http.Transport, rules: DataFrame, root: str) -> DataFrame:
    """Take all runs of ``requests`` that the log under ``root`` doesn't have yet, and return the log.

    It has a row per run: how it ended and why, its records and where they
    landed, and the days that it added to silver or replaced there.  A batch that
    was stopped is finished before new runs begin.
    """
    spark, log, plan = requests.sparkSession, f"{root}/run_log", f"{root}/batches"
    if not tables.table_exists(spark, log):
        tables.write_table(spark.createDataFrame([], _OUTCOME_DDL), log, "batch")
        tables.write_table(spark.createDataFrame([], f"{_RUN_DDL}, run_number int, batch string"), plan, "batch")
    planned = tables.read_table(spark, plan).select("run", "batch").collect()
    known, batches = {r["run"] for r in planned}, {r["batch"] for r in planned}
    due = [run for run in runs_in_order(requests) if run["run"] not in known]
    if due:
        batch = f"batch-{len(batches) + 1:06d}"
        rows = [(*run, number, batch) for number, run in enumerate(due, 1)]
        tables.write_table(spark.createDataFrame(rows, f"{_RUN_DDL}, run_number int, batch string").coalesce(1), plan, "batch")
        batches.add(batch)
    done = {r["batch"] for r in tables.read_table(spark, log).select("batch").distinct().collect()}
    for batch in sorted(batches - done):
        runs = tables.read_table(spark, plan, [batch]).drop("batch")
        tables.write_table(run_batch(runs, requests, transport, rules, root, batch).coalesce(1), log, "batch")
    logged = tables.read_table(spark, log).withColumn("run_at", F.timestamp_micros("run_micros"))
    return logged.select(*LOG_COLUMNS, "landed_at", "reason")


def scheduled_daily_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """How every planned run ended, with its requests answered by the recorded attempts.

    Landed files, archive, tables and the full log are stored under ``root``
    (default: a fresh folder).
    """
    transport = fetching.recorded_transport(tables.read_source(spark, data_dir, "weather_fetch_attempts"))
    requests = tables.read_source(spark, data_dir, "weather_fetch_requests")
    root = root or fresh_folder(spark, "schedule")
    return run_schedule(requests, transport, tables.quality_rules(spark, data_dir), root).select(*LOG_COLUMNS)
