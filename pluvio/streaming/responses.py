"""Streaming ingestion of recorded responses, landing whole runs of valid ones.

Nothing says how many responses a run has, so a run is never closed.  Every
micro-batch is added to a store of responses, and each run it touches is
judged anew from all its responses so far: a valid run's records replace those
it had landed, a run with a broken response is withdrawn.  A batch repeated
after a stop does the same again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvio.plans import ingest
from pluvio.sources import fs
from pluvio.streaming.sources import response_stream

BATCH_COLUMN, BUCKET_COLUMN = "micro_batch", "run_bucket"
#: Folders of the response store; a batch reads only those of its runs.
RUN_BUCKETS = 64


def _bucket(run_id: str) -> Column:
    return F.pmod(F.xxhash64(run_id), F.lit(RUN_BUCKETS)).cast("int")


def _replace(df: DataFrame, path: str, *partitions: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def land_runs(spark: SparkSession, state_path: str, landing_root: str, batch_id: int) -> None:
    """Land, replace or withdraw every run that micro-batch ``batch_id`` touched, and report it."""
    store = spark.read.parquet(f"{state_path}/responses")
    touched = store.where(F.col(BATCH_COLUMN) == batch_id).select(BUCKET_COLUMN, "run_id").distinct()
    responses = store.join(touched, [BUCKET_COLUMN, "run_id"], "left_semi").drop(BATCH_COLUMN, BUCKET_COLUMN)
    report = ingest.run_outcomes(responses).withColumn(BATCH_COLUMN, F.lit(batch_id))
    _replace(report, f"{state_path}/run_report", BATCH_COLUMN)
    records = ingest.records_from_responses(responses)
    if not records.isEmpty():
        ingest.land_records(records, landing_root)
    outcomes = spark.read.parquet(f"{state_path}/run_report").where(F.col(BATCH_COLUMN) == batch_id)
    for row in outcomes.where("not succeeded").select("run_id").toLocalIterator():
        landed = f"{landing_root}/run_id={row['run_id']}"
        if fs.exists(spark, landed):
            records.limit(0).drop("run_id").write.mode("overwrite").json(landed)


def run_report(spark: SparkSession, state_path: str) -> DataFrame:
    """The latest outcome of every run seen so far."""
    reports = spark.read.parquet(f"{state_path}/run_report")
    latest = F.max_by(F.struct(*[c for c in reports.columns if c not in ("run_id", BATCH_COLUMN)]), BATCH_COLUMN)
    return reports.groupBy("run_id").agg(latest.alias("latest")).select("run_id", "latest.*")


def responses_ingest_stream(
    spark: SparkSession,
    incoming: str,
    schema,
    state_path: str,
    landing_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming ingestion of responses arriving as files in ``incoming``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        stored = batch.withColumn(BUCKET_COLUMN, _bucket("run_id")).withColumn(BATCH_COLUMN, F.lit(batch_id))
        _replace(stored, f"{state_path}/responses", BUCKET_COLUMN, BATCH_COLUMN)
        land_runs(batch.sparkSession, state_path, landing_root, batch_id)

    stream = response_stream(spark, incoming, schema)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
