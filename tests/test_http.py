"""Live ingestion through transports made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

from pluvio import schemas as S
from pluvio.plans import fetching, ingest
from pluvio.sources import http

REQUESTS = (
    "request_id bigint, run_id string, run_at timestamp, days_back int, location_id string, city string, "
    "state string, country string, latitude double, longitude double"
)


def _requests(spark, *places):
    """One request per (run_id, latitude)."""
    at = dt.datetime(2026, 1, 3, 12, tzinfo=dt.timezone.utc)
    rows = [(i, run, at, 1, f"l{i}", "São João", "SP", "BR", lat, -46.5) for i, (run, lat) in enumerate(places)]
    return spark.createDataFrame(rows, REQUESTS)


def _get(log: str):
    """Made-up answers by latitude; every request sent adds a line to ``log``."""
    good = json.dumps({"latitude": 0.1, "daily": {"time": ["2026-01-01"], **{m: [1.5] for m in S.MEASURES}}})

    def get(url: str):
        latitude = url.split("latitude=")[1].split("&")[0]
        with open(os.path.join(log, latitude), "a", encoding="utf-8") as sent:
            sent.write("x")
        times = os.path.getsize(os.path.join(log, latitude))
        if latitude == "-1.0" and times < 3:
            return (None, "") if times == 1 else (503, "{}")
        return {"-2.0": (None, ""), "-3.0": (404, "{}")}.get(latitude, (200, good))

    return get


def test_runs_land_only_if_every_request_succeeds_in_the_end(spark, scratch):
    requests = _requests(spark, ("a", -1.0), ("a", -9.0), ("b", -2.0), ("b", -8.0), ("c", -3.0))
    transport = http.live_transport(_get(scratch), partitions=2)
    report = fetching.ingest_live(requests, transport, f"{scratch}/fetched", f"{scratch}/landing").collect()
    assert {(r["run_id"], r["landed"], r["records"]) for r in report} == {("a", True, 2), ("b", False, 0), ("c", False, 0)}
    assert all((r["reason"] is None) == r["landed"] for r in report)
    records = ingest.read_landed_records(spark, f"{scratch}/landing").collect()
    assert sorted(r["latitude"] for r in records) == [-9.0, -1.0] and {r["city"] for r in records} == {"São João"}
    assert all("start_date=2025-12-31&end_date=2026-01-01" in r["source_url"] for r in records)
    sent = {name: os.path.getsize(os.path.join(scratch, name)) for name in ("-1.0", "-9.0", "-2.0", "-8.0", "-3.0")}
    assert sent == {"-1.0": 3, "-9.0": 1, "-2.0": 3, "-8.0": 1, "-3.0": 1}


def test_slow_recorded_answers_count_as_none(spark, scratch):
    requests = _requests(spark, ("a", -1.0), ("b", -2.0))
    at = dt.datetime(2026, 1, 3, 12, tzinfo=dt.timezone.utc)
    rows = [(0, 1, at, 60001, 200, "slow"), (0, 2, at, 60000, 200, "in time"), (1, 1, at, 5, 429, ""), (1, 4, at, 5, 200, "unasked")]
    recording = spark.createDataFrame(rows, "request_id bigint, attempt int, requested_at timestamp, elapsed_ms bigint, status_code int, body string")
    final = fetching.fetch_runs(requests, fetching.recorded_transport(recording), scratch + "/f").orderBy("response_id").collect()
    assert [(r["status_code"], r["body"], r["attempts"]) for r in final] == [(200, "in time", 2), (None, None, 3)]
