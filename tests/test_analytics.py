"""Silver analyses against plain-Python versions over the same silver rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from pluvio.plans import analytics, silver
from pluvio.sources import tables
from tests import brute
from tests.conftest import data_root

ONE = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def data_dir():
    odd = os.path.join(data_root(), "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def sil(spark, data_dir):
    df = silver.build_silver(tables.raw_lines(spark, data_dir)).cache()
    return df, [r.asDict() for r in df.collect()]


def _known(v):
    return v is not None and not math.isnan(v)


def _by_loc(rows):
    out = defaultdict(dict)
    for r in rows:
        out[r["location_id"]][r["weather_date"]] = r
    return out


def test_rolling_7day(sil):
    df, rows = sil
    by = _by_loc(rows)
    got = {(r.location_id, r.weather_date): r for r in analytics.rolling_precipitation(df).collect()}
    assert len(got) == len(rows)
    for loc, days in by.items():
        for d in days:
            window = [days[d - ONE * i] for i in range(7) if d - ONE * i in days]
            vals = [w["precipitation_sum"] for w in window if w["precipitation_sum"] is not None]
            want = None if not vals else (math.nan if any(math.isnan(v) for v in vals) else sum(vals))
            g = got[(loc, d)]
            assert g.days_in_window == len(window)
            assert brute.same(g.precipitation_7d, want, 1e-9)


def _runs(days):
    runs, cur = [], []
    for d in sorted(days):
        if cur and d == cur[-1] + ONE:
            cur.append(d)
        else:
            if cur:
                runs.append(cur)
            cur = [d]
    if cur:
        runs.append(cur)
    return runs


def test_longest_dry_spell(sil):
    df, rows = sil
    by = _by_loc(rows)
    got = {r.location_id: r for r in analytics.longest_spell(df).collect()}
    assert set(got) == set(by)
    for loc, days in by.items():
        runs = _runs([d for d, r in days.items() if r["precipitation_class"] == "dry"])
        best = max(runs, key=lambda r: (len(r), -r[0].toordinal()), default=None)
        g = got[loc]
        assert g.longest_dry_days == (len(best) if best else 0)
        assert g.spell_start == (best[0] if best else None)


def test_heavy_rain_episodes(sil):
    df, rows = sil
    by = _by_loc(rows)
    want = set()
    for loc, days in by.items():
        q = [d for d, r in days.items() if _known(r["precipitation_sum"]) and r["precipitation_sum"] >= 20]
        for run in _runs(q):
            want.add((loc, run[0], run[-1], len(run)))
    got = {(r.location_id, r.start_date, r.end_date, r.days) for r in analytics.heavy_episodes(df).collect()}
    assert got == want


def test_transitions_and_coverage(sil):
    df, rows = sil
    by = _by_loc(rows)
    want = defaultdict(int)
    for loc, days in by.items():
        for d, r in days.items():
            if d + ONE in days:
                want[(loc, r["precipitation_class"], days[d + ONE]["precipitation_class"])] += 1
    got = {(r.location_id, r.from_class, r.to_class): r.transitions for r in analytics.class_transitions(df).collect()}
    assert got == dict(want)
    cov = {r.location_id: r for r in analytics.coverage(df).collect()}
    for loc, days in by.items():
        ds = sorted(days)
        gaps = [(b - a).days - 1 for a, b in zip(ds, ds[1:])]
        c = cov[loc]
        assert c.span_days == (ds[-1] - ds[0]).days + 1
        assert c.days_missing == c.span_days - len(ds)
        assert c.longest_gap_days == max(gaps + [0])


def test_gap_fill(sil):
    df, rows = sil
    by = _by_loc(rows)
    got = {(r.location_id, r.weather_date): r for r in analytics.gap_fill(df).collect()}
    n = 0
    for loc, days in by.items():
        known = {d: r["temperature_2m_mean"] for d, r in days.items() if _known(r["temperature_2m_mean"])}
        kd = sorted(known)
        d = min(days)
        while d <= max(days):
            g = got[(loc, d)]
            n += 1
            if d in known:
                assert not g.filled and g.temperature_2m_mean == known[d]
            else:
                before = [k for k in kd if k < d]
                after = [k for k in kd if k > d]
                assert g.filled
                if before and after:
                    a, b = before[-1], after[0]
                    want = known[a] + (known[b] - known[a]) * (d - a).days / (b - a).days
                    assert abs(g.temperature_2m_mean - want) < 1e-9
                else:
                    assert g.temperature_2m_mean is None
            d += ONE
    assert n == len(got)


def test_top_k_and_wettest(sil):
    df, rows = sil
    groups = defaultdict(list)
    for r in rows:
        if _known(r["temperature_2m_max"]):
            groups[(r["country"], r["state"])].append(r)
    want = set()
    for g, rs in groups.items():
        rs.sort(key=lambda r: (-r["temperature_2m_max"], r["weather_date"], r["location_id"].encode()))
        for i, r in enumerate(rs[:3]):
            want.add((g, i + 1, r["weather_date"], r["location_id"]))
    got = {((r.country, r.state), r.rank, r.weather_date, r.location_id) for r in analytics.hottest_days(df, 3).collect()}
    assert got == want

    totals = defaultdict(list)
    for r in rows:
        totals[(r["country"], r["state"], r["weather_date"].replace(day=1), r["location_id"])].append(r["precipitation_sum"])
    per = defaultdict(list)
    for (c, s, m, loc), vals in totals.items():
        vs = [v for v in vals if v is not None]
        if vs and not any(math.isnan(v) for v in vs):
            per[(c, s, m)].append((sum(vs), loc))
    want = set()
    for g, items in per.items():
        items.sort(key=lambda t: (-t[0], t[1].encode()))
        for i, (_, loc) in enumerate(items[:3]):
            want.add((g, i + 1, loc))
    got = {((r.country, r.state, r.month), r.rank, r.location_id) for r in analytics.wettest_locations(df, 3).collect()}
    assert got == want


def test_robust_mean(sil):
    df, rows = sil
    groups = defaultdict(list)
    for r in rows:
        if _known(r["temperature_2m_mean"]):
            groups[(r["weather_date"], r["state"], r["country"])].append(r["temperature_2m_mean"])
    got = {(r.weather_date, r.state, r.country): r for r in analytics.robust_means(df).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        kept, rounds = list(vals), 0
        while True:
            m = sum(kept) / len(kept)
            s = math.sqrt(sum((v - m) ** 2 for v in kept) / len(kept))
            nxt = [v for v in kept if abs(v - m) <= 3 * s]
            if len(nxt) == len(kept):
                break
            kept, rounds = nxt, rounds + 1
        g = got[k]
        assert g.kept_values == len(kept) and g.rounds == rounds
        assert abs(g.robust_mean - sum(kept) / len(kept)) < 1e-9


def test_quantile_rank_error(sil):
    df, rows = sil
    vals = defaultdict(list)
    for r in rows:
        if _known(r["temperature_2m_max"]):
            vals[r["location_id"]].append(r["temperature_2m_max"])
    for g in analytics.quantiles(df).collect():
        v = sorted(vals[g.location_id])
        n = len(v)
        assert g.n == n
        for q, got in ((0.1, g.p10), (0.5, g.p50), (0.9, g.p90)):
            exact = max(1, math.ceil(q * n))
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions and min(abs(p - exact) for p in positions) <= 0.01 * n + 1e-9, (g.location_id, q)


def test_plausibility_and_class_counts(sil):
    df, rows = sil
    got = {(r.weather_date, r.location_id): r.violations for r in analytics.plausibility(df).collect()}
    for r in rows:
        def k(c, r=r):
            return _known(r[c])

        v = []
        if k("temperature_2m_mean") and k("temperature_2m_min") and r["temperature_2m_mean"] < r["temperature_2m_min"] or (
            k("temperature_2m_mean") and k("temperature_2m_max") and r["temperature_2m_mean"] > r["temperature_2m_max"]
        ):
            v.append("mean_outside_range")
        if k("temperature_2m_min") and k("temperature_2m_max") and r["temperature_2m_min"] > r["temperature_2m_max"]:
            v.append("min_above_max")
        if any(r[m] is not None and math.isnan(r[m]) for m in brute.MEASURES):
            v.append("nan_value")
        if (k("precipitation_sum") and r["precipitation_sum"] < 0) or (k("rain_sum") and r["rain_sum"] < 0):
            v.append("negative_precipitation")
        if k("rain_sum") and k("precipitation_sum") and r["rain_sum"] > r["precipitation_sum"]:
            v.append("rain_above_precipitation")
        assert got.get((r["weather_date"], r["location_id"]), []) == sorted(v)
    counts = {r.location_id: r for r in analytics.class_counts(df).collect()}
    for loc, days in _by_loc(rows).items():
        c = counts[loc]
        assert c.dry_days + c.light_rain_days + c.moderate_rain_days + c.heavy_rain_days == len(days)
        assert c.unknown_precipitation_days == sum(not _known(r["precipitation_sum"]) for r in days.values())


def test_rollup_levels(sil):
    df, rows = sil
    got = {(r.level, r.country, r.state): r for r in analytics.rollup_levels(df).collect()}
    assert got[("all", None, None)].days == len(rows)
    assert got[("all", None, None)].locations == len({r["location_id"] for r in rows})
    per_country = defaultdict(int)
    for r in rows:
        per_country[r["country"]] += 1
    for c, n in per_country.items():
        assert got[("country", c, None)].days == n
    assert sum(v.days for (lvl, _, _), v in got.items() if lvl == "state") == len(rows)


def test_robust_mean_large_group(spark):
    import random

    # Made-up readings of one state on one day: 4000 locations, a few far off.
    rng = random.Random(3)
    vals = [rng.gauss(20, 2) for _ in range(4000)] + [60.0, 61.0, -30.0]
    rows = [(dt.date(2025, 1, 1), f"loc{i}", "SP", "BR", v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(
        rows, "weather_date date, location_id string, state string, country string, temperature_2m_mean double"
    )
    got = analytics.robust_means(df).first()
    kept, rounds = list(vals), 0
    while True:
        m = sum(kept) / len(kept)
        s = math.sqrt(sum((v - m) ** 2 for v in kept) / len(kept))
        nxt = [v for v in kept if abs(v - m) <= 3 * s]
        if len(nxt) == len(kept):
            break
        kept, rounds = nxt, rounds + 1
    assert (got.kept_values, got.rounds) == (len(kept), rounds)
    assert abs(got.robust_mean - sum(kept) / len(kept)) < 1e-9
