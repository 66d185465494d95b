"""Live ingestion: plan each run's requests, fetch them, land the runs that succeeded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.functions.timefmt import utc_wall_clock
from pluvio.plans import ingest
from pluvio.session import fresh_folder
from pluvio.sources import http
from pluvio.sources.tables import read_source, write_table


def plan_runs(requests: DataFrame) -> DataFrame:
    """``requests`` (run_at, days_back and location columns) with the URL of their own look-back window."""
    end = F.date_sub(F.to_date(utc_wall_clock(F.col("run_at"))), ingest.LAG_DAYS)
    start = F.date_sub(end, F.col("days_back"))
    return requests.withColumn("request_url", ingest.request_url(F.col("latitude"), F.col("longitude"), start, end))


def fetch_runs(requests: DataFrame, transport: http.Transport, folder: str) -> DataFrame:
    """Responses to all planned requests, stored under ``folder`` with time-outs and failures.

    They have the columns of recorded responses, so validation and landing
    treat live and recorded responses alike.
    """
    planned = plan_runs(requests)
    final = http.fetch(planned, transport, f"{folder}/attempts")
    batch = F.date_format(utc_wall_clock(F.col("requested_at")), "yyyyMMddHHmmss")
    responses = planned.join(final, "request_id").select(
        F.col("request_id").alias("response_id"),
        "run_id",
        batch.alias("batch_id"),
        "requested_at",
        *S.LOCATION_FIELDS,
        "request_url",
        "status_code",
        "body",
        "attempts",
    )
    responses.write.parquet(f"{folder}/responses")
    return requests.sparkSession.read.parquet(f"{folder}/responses")


def recorded_transport(attempts: DataFrame, time_limit_ms: int = int(http.TIME_LIMIT_S * 1000)) -> http.Transport:
    """Answer attempts from a recording (request_id, attempt, requested_at, elapsed_ms, status_code, body)."""
    recording = attempts.dropDuplicates(["request_id", "attempt"]).select(
        "request_id",
        "attempt",
        "requested_at",
        F.when(F.col("elapsed_ms") <= time_limit_ms, F.col("status_code")).alias("status_code"),
        "body",
    )
    return lambda requests: requests.join(recording, ["request_id", "attempt"], "left")


def ingest_live(requests: DataFrame, transport: http.Transport, folder: str, landing_root: str) -> DataFrame:
    """Fetch all ``requests`` and land every run whose requests all succeeded.

    Returns one row per run with the records landed and where, or the reason
    why it failed; see :func:`pluvio.plans.ingest.ingest_into`.
    """
    responses = fetch_runs(requests, transport, folder)
    return ingest.ingest_into(requests.sparkSession, responses, landing_root)


def live_fetch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records landed from the planned requests, answered by the recorded attempts.

    ``run_report`` beside the landing folder says per run how many records were
    landed and where, or why it failed.
    """
    folder = fresh_folder(spark, "live-ingest")
    transport = recorded_transport(read_source(spark, data_dir, "weather_fetch_attempts"))
    report = ingest_live(read_source(spark, data_dir, "weather_fetch_requests"), transport, folder, f"{folder}/landing")
    write_table(report, f"{folder}/run_report")
    return ingest.read_landed_records(spark, f"{folder}/landing")
