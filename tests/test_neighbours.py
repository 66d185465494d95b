"""Nearest locations, level shifts, valid descriptions and trailing summaries against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from pluvio.operators.sphere import nearest
from pluvio.plans import descriptions, neighbours, trailing
from pluvio.plans.bronze import bronze_daily_weather
from pluvio.plans.silver import silver_daily_weather
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _km(a, b):
    north, other = math.radians(a[0]), math.radians(b[0])
    east = math.radians(a[1]) - math.radians(b[1])
    half = math.sin((north - other) / 2) ** 2 + math.cos(north) * math.cos(other) * math.sin(east / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, half)))


def _known(*values):
    return all(v is not None and v == v for v in values)


def _close(a, b):
    return a == b or (a is not None and b is not None and (math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) or (a != a and b != b)))


def test_nearest_points_anywhere_on_the_sphere(spark):
    rng = random.Random(2)
    points = [(0, f"p{i}", math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for i in range(300)]
    points += [(0, f"n{i}", 90.0 - i * 1e-7, 60.0 * i) for i in range(6)] + [(0, f"d{i}", 1.0, 180.0 - i * 1e-5) for i in range(4)]
    points += [(0, f"e{i}", 1.0, -180.0 + i * 1e-5) for i in range(4)] + [(0, f"s{i}", 10.0, 10.0) for i in range(9)]
    points += [(1, "x", 0.0, 0.0), (1, "y", 0.0, 179.0), (2, "alone", 5.0, 5.0)]
    found = defaultdict(list)
    df = spark.createDataFrame(points, "day int, name string, latitude double, longitude double")
    for r in nearest(df, ["day"], "name", 4).where("place > 0").orderBy("place").collect():
        found[r["a"]["day"], r["a"]["name"]].append((r["b"]["name"], r["km"]))
    for day, name, *place in points:
        others = sorted((_km(place, p[2:]), p[1]) for p in points if p[0] == day and p[1] != name)[:4]
        own = found[day, name]
        assert len(own) == len(others)
        assert all(_close(km, far) for (_, km), (far, _) in zip(own, others)), (name, own, others)


@pytest.mark.parametrize("folder", FOLDERS)
def test_neighbour_temperatures_equal_all_distances(spark, folder):
    data = os.path.join(data_root(), folder)
    days = defaultdict(list)
    for r in silver_daily_weather(spark, data).collect():
        if _known(r["temperature_2m_mean"], r["latitude"], r["longitude"]):
            days[r["weather_date"]].append((r["location_id"], (r["latitude"], r["longitude"]), r["temperature_2m_mean"]))
    found = {(r["weather_date"], r["location_id"]): r for r in neighbours.neighbour_temperature_check(spark, data).collect()}
    assert len(found) == sum(map(len, days.values()))
    for day, rows in days.items():
        for name, place, own in rows:
            near = sorted((_km(place, p), other.encode(), t) for other, p, t in rows if other != name)[:5]
            r = found[day, name]
            assert (r["temperature_2m_mean"], r["neighbours"]) == (own, len(near))
            assert _close(r["farthest_km"], near[-1][0] if near else None)
            assert _close(r["neighbour_mean"], sum(t for *_, t in near) / len(near) if near else None)


def _cost(values, starts, penalty):
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
    return sum(((p - p.mean()) ** 2).sum() + penalty for p in parts)


def test_segments_are_the_cheapest(spark):
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 60):
        for penalty in (0.5, 5.0, 100.0):
            values = rng.normal(size=n) + np.repeat(rng.normal(scale=4, size=-(-n // 9)), 9)[:n]
            best = [0.0]
            for end in range(1, n + 1):
                best.append(min(best[a] + _cost(values[a:end], [0], penalty) for a in range(end)))
            assert _cost(values, neighbours.cheapest_segments(values, penalty), penalty) == pytest.approx(best[-1])
    day = dt.date(2024, 1, 1)
    rows = [("moved", day + dt.timedelta(i), float(i % 3) + 9 * (i >= 120), 1.0, 1) for i in range(200)]
    rows += [("steady", day + dt.timedelta(2 * i), float(i % 5), 0.0, 5) for i in range(200)] + [("alone", day, 1.0, None, 0)]
    df = spark.createDataFrame(rows, "location_id string, weather_date date, temperature_2m_mean double, neighbour_mean double, neighbours int")
    found = {(r["location_id"], r["start_date"]): (r["days"], r["shift"]) for r in neighbours.level_shifts(df).collect()}
    assert set(found) == {("moved", day), ("moved", day + dt.timedelta(120)), ("steady", day)}
    assert found["steady", day] == (200, None) and found["moved", day + dt.timedelta(120)] == (80, pytest.approx(9, abs=0.1))


def _order(*values):
    """NULL lowest, NaN highest."""
    return tuple((v is not None, v != v if isinstance(v, float) else False, 0 if v is None or v != v else v) for v in values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_descriptions_valid_on_each_day(spark, folder):
    data = os.path.join(data_root(), folder)
    daily = {}
    for r in bronze_daily_weather(spark, data).collect():
        if r["location_id"] is not None and r["ingested_at"] is not None:
            key, text = (r["location_id"], r["ingested_at"].date()), tuple(r[c] for c in descriptions.DESCRIPTION)
            rank = _order(r["ingested_at"], r["batch_id"], *text)
            daily[key] = max(daily.get(key, (rank, text)), (rank, text), key=lambda pair: pair[0])
    history = defaultdict(list)
    for (location, day), (_, text) in sorted(daily.items(), key=lambda item: item[0]):
        if not history[location] or _order(*history[location][-1][1]) != _order(*text):
            history[location].append((day, text))
    expected = {}
    for r in silver_daily_weather(spark, data).collect():
        known = history[r["location_id"]]
        valid = [h for h in known if h[0] <= r["weather_date"]][-1:] or known[:1] or [(None, (None,) * 5)]
        expected[r["weather_date"], r["location_id"]] = _order(valid[0][0], *valid[0][1])
    rows = descriptions.weather_with_valid_location(spark, data).collect()
    assert {(r["weather_date"], r["location_id"]): _order(r["valid_from"], *[r[c] for c in descriptions.DESCRIPTION]) for r in rows} == expected
    assert len(rows) == len(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_trailing_summary_equals_each_window(spark, folder):
    data = os.path.join(data_root(), folder)
    groups = defaultdict(list)
    for r in silver_daily_weather(spark, data).collect():
        groups[r["state"], r["country"]].append(r)
    first = min(r["weather_date"] for rows in groups.values() for r in rows)
    last = max(r["weather_date"] for rows in groups.values() for r in rows)
    found = {(r["day"], r["state"], r["country"]): r for r in trailing.state_trailing_summary(spark, data).collect()}
    windows = 0
    for (state, country), rows in groups.items():
        for i in range((last - first).days + 1):
            day = first + dt.timedelta(i)
            held = [r for r in rows if day - dt.timedelta(29) <= r["weather_date"] <= day]
            if held:
                windows += 1
                r = found[day, state, country]
                assert (r["locations"], r["location_days"]) == (len({h["location_id"] for h in held}), len(held))
                rain = [h["precipitation_sum"] for h in held if h["precipitation_sum"] is not None]
                assert _close(r["total_precipitation_mm"], sum(rain) if rain else None)
                values = sorted(h["temperature_2m_mean"] for h in held if _known(h["temperature_2m_mean"]))
                if values:
                    places = [i + 1 for i, v in enumerate(values) if v == r["median_temperature"]]
                    assert min(abs(p - math.ceil(len(values) / 2)) for p in places) <= 0.01 * len(values)
                else:
                    assert r["median_temperature"] is None
    assert windows == len(found)


def test_only_near_rows_are_shuffled_to_find_the_nearest(spark):
    points = spark.range(100).selectExpr("id % 2 as day", "id as name", "double(id % 80) as latitude", "double(id) as longitude")
    plan = nearest(points, ["day"], "name", 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_columns_that_nobody_reads_are_not_shuffled_to_find_the_nearest(spark):
    points = spark.range(100).selectExpr("id % 2 as day", "id as name", "double(id % 80) as latitude", "double(id) as longitude", "string(id * 7) as remark")
    found = nearest(points, ["day"], "name", 3).select("a.name", "place", "km")
    assert "remark" not in found._jdf.queryExecution().optimizedPlan().toString()
