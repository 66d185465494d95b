"""The scheduled build stores every result; the refetch plan covers exactly what is missing."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from pluvio import schemas as S
from pluvio.plans import build, refetch, reports, silver
from pluvio.sources import tables


def test_build_stores_layers_and_ordered_reports(spark, sf001, scratch):
    first = build.build_layers_and_reports(spark, sf001, f"{scratch}/w").collect()
    assert [r["name"] for r in first] == [
        S.BRONZE_TABLE, S.SILVER_TABLE, S.GOLD_CITY_TABLE, S.GOLD_STATE_TABLE, build.WARMEST_CITIES, build.DAILY_STATE,
    ]
    rows = {r["name"]: r["rows"] for r in first}
    assert rows[build.WARMEST_CITIES] == rows[S.GOLD_CITY_TABLE] and rows[build.DAILY_STATE] == rows[S.GOLD_STATE_TABLE]
    stored = tables.read_table(spark, f"{scratch}/w/reports/{build.DAILY_STATE}")
    expected = reports.report_daily_state(spark, sf001)
    assert stored.exceptAll(expected).count() == 0 and stored.count() == expected.count()
    dates = [r["weather_date"] for r in stored.collect()]
    assert dates == sorted(dates, reverse=True)
    assert build.build_layers_and_reports(spark, sf001, f"{scratch}/w").collect() == first
    with pytest.raises(FileNotFoundError):
        build.build_with_reports(spark, build.tables.raw_lines(spark, sf001).limit(0), f"{scratch}/empty")


def test_refetch_plan_and_complete_days_fill_the_calendar(spark, sf01):
    rows = [r for r in silver.silver_daily_weather(spark, sf01).collect()]
    known = defaultdict(set)
    for r in rows:
        if all(r[m] is not None and r[m] == r[m] for m in S.MEASURES):
            known[r["location_id"]].add(r["weather_date"])
    first, last = min(r["weather_date"] for r in rows), max(r["weather_date"] for r in rows)
    calendar = {first + dt.timedelta(days=i) for i in range((last - first).days + 1)}
    planned = defaultdict(list)
    for r in refetch.gap_refetch_plan(spark, sf01).collect():
        days = [r["start_date"] + dt.timedelta(days=i) for i in range(r["days"])]
        assert days[-1] == r["end_date"] and f"start_date={r['start_date']}&end_date={r['end_date']}" in r["request_url"]
        planned[r["location_id"], r["latitude"], r["longitude"]] += days
    places = {
        (r["location_id"], r["latitude"], r["longitude"])
        for r in refetch.tables.locations(spark, sf01).collect()
        if r["latitude"] is not None and r["longitude"] is not None
    }
    for place in places:
        assert sorted(planned.pop(place, [])) == sorted(calendar - known[place[0]])
    assert not planned
