"""Bronze, silver and gold against brute-force Python over the same lines."""

from __future__ import annotations

import pytest

from pluvio.plans import bronze, gold, silver
from pluvio.sources import tables
from tests import brute


def _lines(spark, data_dir):
    return [tuple(r) for r in tables.raw_lines(spark, data_dir).collect()]


@pytest.fixture(scope="module")
def expected(spark, sf01):
    rows, rejected = brute.bronze(_lines(spark, sf01))
    sil = brute.silver(rows)
    return rows, rejected, sil


def test_quarantine_matches_bruteforce(spark, sf01, expected):
    _, rejected, _ = expected
    got = {(r.file_path, r.line_number, r.reason) for r in bronze.quarantine_raw_lines(spark, sf01).collect()}
    assert got == set(rejected)


def test_bronze_plus_quarantine_is_every_line(spark, sf01, expected):
    rows, rejected, _ = expected
    assert bronze.bronze_daily_weather(spark, sf01).count() == len(rows)
    assert len(rows) + len(rejected) == tables.raw_lines(spark, sf01).count()


def test_silver_matches_bruteforce(spark, sf01, expected):
    _, _, sil = expected
    got = {(r.weather_date, r.location_id): r.asDict() for r in silver.silver_daily_weather(spark, sf01).collect()}
    assert set(got) == set(sil)
    for key, want in sil.items():
        row = got[key]
        for col in ["city", "state", "country", "batch_id", "ingested_at", "precipitation_class"] + brute.MEASURES:
            assert brute.same(row[col], want[col]), (key, col, row[col], want[col])


def test_gold_by_city_matches_bruteforce(spark, sf01, expected):
    _, _, sil = expected
    want = brute.gold_by_city(sil.values())
    got = gold.gold_weather_by_city(spark, sf01).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.location_id, r.city, r.state, r.country)]
        for col, v in w.items():
            tol = 0.011 if col.startswith(("avg_", "total_precipitation")) else 1e-9
            assert brute.same(r[col], v, tol), (r.location_id, col, r[col], v)


def test_gold_daily_state_matches_bruteforce(spark, sf01, expected):
    _, _, sil = expected
    want = brute.gold_daily_state(sil.values())
    got = gold.gold_weather_daily_state(spark, sf01).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.weather_date, r.state, r.country)]
        for col, v in w.items():
            tol = 0.011 if col.startswith(("avg_", "total_precipitation")) else 1e-9
            assert brute.same(r[col], v, tol), (r.weather_date, r.state, col, r[col], v)
