"""Raw-file audits, lineage counts and reconciliation against plain Python."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pytest

from pluvio import schemas as S
from pluvio.plans import lineage, silver
from pluvio.plans.layers import build_layers, reconcile
from pluvio.sources import tables
from tests import brute
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def data_dir(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("no such data folder")
    return path


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return [tuple(r) for r in tables.raw_lines(spark, data_dir).collect()]


def _obj(line):
    try:
        o = json.loads(line)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def test_drop_accounting_and_reconciliation(spark, data_dir, lines, scratch):
    rows, rejected = brute.bronze(lines)
    sil = brute.silver(rows)
    want = Counter()
    want["quarantined"] = len(rejected)
    for r in rows:
        if r["weather_date"] is None:
            want["null_weather_date"] += 1
        elif r["location_id"] is None:
            want["null_location_id"] += 1
    want["kept"] = len(sil)
    want["superseded"] = len(lines) - sum(want.values())
    got = {r.outcome: r.rows for r in lineage.silver_drop_accounting(spark, data_dir).collect()}
    assert got == {k: v for k, v in want.items() if v}
    raw = tables.raw_lines(spark, data_dir)
    rec = reconcile(spark, raw, build_layers(spark, raw, scratch)).first()
    assert rec.consistent and rec.raw_lines == len(lines) and rec.silver_rows == len(sil)


def test_versions_and_late_arrivals(spark, data_dir, lines):
    rows, _ = brute.bronze(lines)
    keyed = [r for r in rows if r["weather_date"] is not None and r["location_id"] is not None]
    groups = defaultdict(list)
    for r in keyed:
        groups[(r["weather_date"], r["location_id"])].append(r)
    got = {(r.weather_date, r.location_id): r for r in lineage.version_history(spark, data_dir).collect()}
    assert set(got) == set(groups)

    def norm(v):
        return "nan" if v is not None and math.isnan(v) else (0.0 if v == 0 else v)

    for k, rs in groups.items():
        g = got[k]
        assert g.versions == len(rs)
        assert g.batches == len({r["batch_id"] for r in rs if r["batch_id"] is not None})
        assert g.revised == (len({tuple(norm(r[m]) for m in brute.MEASURES) for r in rs}) > 1)
    kept_ids = {id(max(rs, key=brute._rank_key)) for rs in groups.values()}
    lag = defaultdict(lambda: [0, set(), 0])
    for r in rows:
        if r["weather_date"] is None or r["ingested_at"] is None:
            continue
        e = lag[(r["ingested_at"].date() - r["weather_date"]).days]
        e[0] += 1
        if r["location_id"] is not None:
            e[1].add(r["location_id"])
        e[2] += id(r) in kept_ids
    got = {r.lag_days: (r.rows, r.locations, r.kept) for r in lineage.late_arrival_profile(spark, data_dir).collect()}
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in lag.items()}


def test_measure_revisions_latest_is_silver(spark, data_dir):
    rev = lineage.measure_revisions(spark, data_dir)
    s = silver.silver_daily_weather(spark, data_dir)
    rows = rev.join(s, S.SILVER_KEY).collect()
    for r in rows:
        assert brute.same(r.latest_value, r[r.measure])
        assert r.distinct_values >= 2
