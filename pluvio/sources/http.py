"""Sending planned archive-API requests, with a time limit and retries.

A transport takes the requests of one attempt (request_id, request_url,
attempt) and returns their answers; see :data:`ANSWER_DDL`.  The live transport
sends them from the executors.  The answers of an attempt are written before
anything reads them, so no request is sent again because a later step runs
twice.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ``status_code`` is NULL when no answer came in time.
ANSWER_DDL = "request_id bigint, attempt int, requested_at timestamp, status_code int, body string"

Transport = Callable[[DataFrame], DataFrame]
Get = Callable[[str], tuple[int | None, str]]

ATTEMPTS = 3
TIME_LIMIT_S = 60.0


def urllib_get(time_limit_s: float = TIME_LIMIT_S) -> Get:
    """GET a URL as (status, body); HTTP errors are answers, a lost connection or time-out gives (None, "")."""

    def get(url: str) -> tuple[int | None, str]:
        import http.client
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=time_limit_s) as answer:
                return answer.status, answer.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException):
            return None, ""

    return get


def live_transport(get: Get | None = None, partitions: int = 8, time_limit_s: float = TIME_LIMIT_S) -> Transport:
    """Send requests from at most ``partitions`` tasks at once.

    An answer that took longer than the limit as a whole counts as none.
    """
    get = get or urllib_get(time_limit_s)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for request_id, url, attempt in zip(batch["request_id"], batch["request_url"], batch["attempt"]):
                sent, started = dt.datetime.now(dt.timezone.utc), time.monotonic()
                status, body = get(url)
                if time.monotonic() - started > time_limit_s:
                    status, body = None, ""
                rows.append((request_id, attempt, sent, status, body))
            out = pd.DataFrame(rows, columns=["request_id", "attempt", "requested_at", "status_code", "body"])
            yield out.astype({"status_code": "Int32"})

    return lambda requests: requests.repartition(partitions).mapInPandas(send, ANSWER_DDL)


def fetch(requests: DataFrame, transport: Transport, path: str, attempts: int = ATTEMPTS) -> DataFrame:
    """Final outcome of every row of ``requests`` (request_id, request_url), one row each.

    No answer, status 429 and 5xx are tried again, up to ``attempts`` times in
    all.  Each attempt's outcomes are stored under ``path`` before the next.
    """
    spark = requests.sparkSession
    again = F.col("status_code").isNull() | (F.col("status_code") == 429) | F.col("status_code").between(500, 599)
    open_ = requests.select("request_id", "request_url")
    for attempt in range(1, attempts + 1):
        answers = transport(open_.withColumn("attempt", F.lit(attempt)))
        answers.select("request_id", "attempt", "requested_at", "status_code", "body").write.parquet(f"{path}/attempt={attempt}")
        stored = spark.read.schema(ANSWER_DDL).parquet(f"{path}/attempt={attempt}")
        retry = stored.where(again).select("request_id")
        if attempt == attempts or retry.isEmpty():
            break
        open_ = requests.select("request_id", "request_url").join(retry, "request_id", "left_semi")
    every = spark.read.schema(ANSWER_DDL).parquet(*[f"{path}/attempt={n}" for n in range(1, attempt + 1)])
    final = F.max_by(F.struct("requested_at", "status_code", "body"), "attempt").alias("final")
    return every.groupBy("request_id").agg(final, F.max("attempt").alias("attempts")).select("request_id", "attempts", "final.*")
