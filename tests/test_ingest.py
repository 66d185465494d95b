"""Response validation, record extraction, landing and resuming."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.plans import bronze, ingest
from pluvio.sources import tables
from tests.conftest import data_root

MEAS = S.MEASURES


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.1")


def _outcome(status, body):
    try:
        o = json.loads(body)
    except ValueError:
        o = None
    if not isinstance(o, dict):
        return ("http_error" if not 200 <= status <= 299 else "not_json"), None
    daily = o.get("daily")
    days = len(daily["time"]) if isinstance(daily, dict) and isinstance(daily.get("time"), list) else 0
    if not 200 <= status <= 299:
        return "http_error", days
    if not isinstance(daily, dict):
        return "empty", 0
    sizes = [len(daily[a]) for a in ["time"] + MEAS if isinstance(daily.get(a), list)]
    if len(set(sizes)) > 1:
        return "ragged", days
    if not sizes or max(sizes) == 0:
        return "empty", days
    if any(daily.get(m) is None for m in MEAS):
        return "missing_variable", days
    return "ok", days


def test_validation_matches_python(spark, data_dir):
    resp = tables.responses(spark, data_dir).collect()
    got = {r.response_id: (r.outcome, r.days) for r in ingest.response_validation(spark, data_dir).collect()}
    for r in resp:
        assert got[r.response_id] == _outcome(r.status_code, r.body), r.response_id


def test_records_match_python(spark, data_dir):
    resp = tables.responses(spark, data_dir).collect()
    runs = defaultdict(list)
    for r in resp:
        runs[r.run_id].append(r)
    want = []
    for run, rs in runs.items():
        if any(_outcome(r.status_code, r.body)[0] in ("http_error", "not_json", "ragged") for r in rs):
            continue
        for r in rs:
            daily = json.loads(r.body).get("daily") or {}
            for i, t in enumerate(daily.get("time") or []):
                vals = tuple(
                    (daily[m][i] if isinstance(daily.get(m), list) and i < len(daily[m]) else None) for m in MEAS
                )
                stamp = r.requested_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"
                want.append((t, vals, r.location_id, r.request_url, stamp, r.batch_id))
    got = [
        (x.time, tuple(x[m] for m in MEAS), x.location_id, x.source_url, x._ingested_at, x._batch_id)
        for x in ingest.ingest_responses(spark, data_dir).collect()
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    outcomes = {r.run_id: r for r in ingest.response_run_outcomes(spark, data_dir).collect()}
    assert sum(o.records for o in outcomes.values()) == len(want)


def test_land_read_back_and_resume(spark, data_dir, scratch):
    responses = tables.responses(spark, data_dir)
    landing = os.path.join(scratch, "landing")
    report = ingest.ingest_into(spark, responses, landing).collect()
    landed = ingest.landed_runs(spark, landing)
    assert sorted(r.run_id for r in report if r.succeeded) == landed
    lines = ingest.read_landed(spark, landing)
    expected = ingest.ingest_responses(spark, data_dir).count()
    assert lines.count() == expected
    # Every landed line parses into a bronze row, and non-ASCII text is kept as is.
    parsed = bronze.parse_raw_lines(lines)
    assert parsed.where(F.col("reason").isNotNull()).count() == 0
    assert lines.where(F.col("line").contains("\\u00")).count() == 0
    # A second run lands nothing new and rewrites nothing.
    before = sorted(os.listdir(landing))
    again = ingest.ingest_into(spark, responses, landing).collect()
    assert not any(r.landed for r in again)
    assert sorted(os.listdir(landing)) == before
    # Resuming with some runs already landed returns exactly the others.
    some = landed[: len(landed) // 2]
    rest = ingest.ingest_resume(spark, data_dir, some)
    full = ingest.ingest_responses(spark, data_dir)
    assert rest.count() == full.count() - full.join(
        responses.select("request_url", "run_id").where(F.col("run_id").isin(*some)), F.col("source_url") == F.col("request_url"), "left_semi"
    ).count()


def test_request_plan_window_and_url(spark, data_dir):
    plan = ingest.plan_requests(tables.locations(spark, data_dir), dt.date(2026, 2, 2)).collect()
    assert plan and all(p.start_date == dt.date(2026, 1, 1) and p.end_date == dt.date(2026, 1, 31) for p in plan)
    for p in plan:
        if p.latitude is None or p.longitude is None:
            assert p.request_url is None
        else:
            assert p.request_url.startswith(
                f"https://archive.weather-api.example/v1/archive?latitude={p.latitude!r}&longitude={p.longitude!r}"
                "&start_date=2026-01-01&end_date=2026-01-31&daily=temperature_2m_max%2C"
            )
            assert p.request_url.endswith("&timezone=America%2FSao_Paulo")


def test_coordinate_drift_haversine(spark, data_dir):
    import math

    for r in ingest.response_coordinate_drift(spark, data_dir).collect():
        p1, p2 = math.radians(r.latitude), math.radians(r.grid_latitude)
        dp, dl = p2 - p1, math.radians(r.grid_longitude - r.longitude)
        a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        assert abs(r.distance_km - 2 * 6371.0 * math.asin(math.sqrt(a))) < 1e-6
