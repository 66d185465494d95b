"""Rain events against a plain search through all pairs, and restatements against rebuilds after each run."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from pluvio import schemas as S
from pluvio.plans import gold, restatements, silver, storms
from pluvio.sources import tables
from tests.conftest import data_root
from tests.test_neighbours import _close, _km, _known


@pytest.mark.parametrize("folder,max_km", [("sf0.01", 200.0), ("odd", 60.0), ("odd", 700.0)])
def test_events_equal_a_search_through_all_pairs(spark, folder, max_km):
    data = os.path.join(data_root(), folder)
    rows = silver.silver_daily_weather(spark, data).collect()
    rows = [r for r in rows if _known(r["precipitation_sum"], r["latitude"], r["longitude"]) and r["precipitation_sum"] >= 20]
    waiting, expected = set(range(len(rows))), {}
    while waiting:
        event, reached = [], [waiting.pop()]
        while reached:
            a = rows[reached.pop()]
            event.append(a)
            for i in list(waiting):
                b = rows[i]
                if abs((a["weather_date"] - b["weather_date"]).days) <= 1 and _km((a["latitude"], a["longitude"]), (b["latitude"], b["longitude"])) <= max_km:
                    waiting.remove(i)
                    reached.append(i)
        first = min((r["weather_date"], r["location_id"].encode()) for r in event)
        expected[first] = (max(r["weather_date"] for r in event), len({r["location_id"] for r in event}), len(event), sum(r["precipitation_sum"] for r in event))
    found = storms.regional_rain_events(spark, data, max_km).collect()
    assert len(found) == len(expected)
    for r in found:
        end, locations, days, rain = expected[r["start_date"], r["first_location_id"].encode()]
        assert (r["end_date"], r["locations"], r["location_days"]) == (end, locations, days)
        assert _close(r["total_precipitation_mm"], rain)


def _figures(spark, raw):
    rows = gold.gold_daily_state_from_silver(silver.build_silver(raw)).collect()
    return {(*[r[c] for c in S.GOLD_STATE_KEY], f): None if r[f] is None else float(r[f]) for r in rows for f in restatements.FIGURES}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restatements_lead_from_each_rebuild_to_the_next(spark, folder):
    data = os.path.join(data_root(), folder)
    raw = tables.raw_lines(spark, data).cache()
    files = sorted((r[0] for r in raw.select("file_path").distinct().collect()), key=str.encode)
    log = defaultdict(dict)
    for r in restatements.daily_state_restatements(spark, data).collect():
        log[r["file_path"]][r["weather_date"], r["state"], r["country"], r["figure"]] = (r["old_value"], r["new_value"])
    assert log and set(log) <= set(files)
    for at in sorted({1, len(files) // 3, len(files) // 2, len(files) - 1}):
        before, after = (_figures(spark, raw.where(raw["file_path"] <= name)) for name in files[at - 1 : at + 1])
        seen = {key[:3] for key in before}
        for key in set(before) | set(after):
            old, new = before.get(key), after.get(key)
            change = log[files[at]].get(key)
            if change:
                assert all(_close(a, b) or abs(a - b) < 0.011 for a, b in zip(change, (old, new))), (key, change, old, new)
            elif key[:3] in seen:
                assert _close(old, new) or abs(old - new) < 0.011, (key, old, new)
    assert isinstance(next(iter(log[max(log)]))[0], dt.date)


def test_a_dense_region_is_joined_without_comparing_all_its_locations(spark, monkeypatch):
    # Made up for the test: a grid of 3,600 places a few kilometres apart, and one far away.
    places = [(f"l{i:04d}", -20 + i % 60 * 0.08, -50 + i // 60 * 0.08) for i in range(3600)] + [("far", 40.0, 10.0)]
    rows = [(dt.date(2024, 1, 1), name, float(lat), float(lon), 25.0) for name, lat, lon in places]
    heavy = spark.createDataFrame(rows, "weather_date date, location_id string, latitude double, longitude double, precipitation_sum double")
    compared, near = [], storms._near

    def counted(beside, places, max_km):
        held = places.groupBy("node").count()
        a, b = (held.withColumnsRenamed({"node": f"{side}_node", "count": side}) for side in "ab")
        compared.append(beside.join(a, "a_node").join(b, "b_node").selectExpr("coalesce(sum(a * b), 0)").first()[0])
        return near(beside, places, max_km)

    monkeypatch.setattr(storms, "_near", counted)
    found = storms.rain_events(heavy).orderBy("locations").collect()
    assert [(r["first_location_id"], r["locations"]) for r in found] == [("far", 1), ("l0000", 3600)]
    assert 0 < sum(compared) < len(places) ** 2 / 100
