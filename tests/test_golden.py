"""A small hand-built case with known silver, gold, report and check results.

The raw lines are made up for the test: three locations on three days with
competing versions, boundary precipitation values, NULL keys and a NULL
state, so every tie-break and NULL rule is exercised.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pluvio.operators.quality import check_suite
from pluvio.plans import bronze, gold, reports, silver
from pluvio.plans.layers import build_layers, run_checks
from pluvio.sources import tables

I1 = "2026-01-05T10:00:00+00:00"
I2 = "2026-01-06T10:00:00+00:00"
B1, B2, B3 = "20260105100000", "20260106100000", "20260106100001"

# row: time, location_id, city, state, tmax, tmin, tmean, precip, wind, ingested_at, batch_id
ROWS = [
    ("2026-01-01", "a", "Alfa", "SP", 30, 20, 25, 10, 10, I1, B3),
    ("2026-01-01", "a", "Alfa", "SP", 31, 21, 26, 0, 12, I2, B2),
    ("2026-01-02", "a", "Alfa", "SP", 28, 18, 23, 1, 8, I2, B2),
    ("2026-01-02", "a", "Alfa", "SP", 29, 19, 24, 5, 14, I2, B3),
    ("2026-01-03", "a", "Alfa", "SP", 27, 17, 22.5, 20, 20, I2, B2),
    ("2026-01-01", "b", "São Bento", "SP", 25, 15, 20, 4.75, 6, I2, B2),
    ("2026-01-02", "b", "São Bento", "SP", 26, 16, None, 19.75, 7, I2, B2),
    ("2026-01-03", "b", "São Bento", "SP", 24, 14, 19, None, 9, I2, B2),
    ("2026-01-01", "c", "Gama", "RJ", 35, 25, 30, -1, 5, I1, B1),
    ("2026-01-01", "c", "Gama", "RJ", 36, 26, 31, 0, 5, None, B3),
    (None, "c", "Gama", "RJ", 40, 30, 35, 0, 5, I2, B2),
    ("2026-01-02", None, "Gama", "RJ", 40, 30, 35, 0, 5, I2, B2),
    ("2026-01-03", "d", "Delta", None, None, None, None, None, None, I2, None),
]


def _line(r) -> str:
    t, loc, city, state, tmax, tmin, tmean, p, wind, ing, batch = r
    rec = {
        "time": t,
        "temperature_2m_max": tmax,
        "temperature_2m_min": tmin,
        "temperature_2m_mean": tmean,
        "precipitation_sum": p,
        "rain_sum": p,
        "wind_speed_10m_max": wind,
        "location_id": loc,
        "city": city,
        "state": state,
        "country": "BR",
        "latitude": -23.5,
        "longitude": -46.0,
        "source": "weather-archive-api",
        "source_url": "https://example.invalid/x",
        "_ingested_at": ing,
        "_batch_id": batch,
    }
    return json.dumps(rec, ensure_ascii=False)


@pytest.fixture(scope="module")
def raw(spark):
    rows = [("raw/daily_weather/dt=2026-01-06/f.jsonl", i + 1, _line(r)) for i, r in enumerate(ROWS)]
    return spark.createDataFrame(rows, "file_path string, line_number bigint, line string")


def test_bronze_keeps_every_line(raw):
    assert bronze.build_bronze(raw).count() == 13
    assert bronze.build_quarantine(raw).count() == 0


def test_silver_rows_and_classes(raw):
    got = {(str(r.weather_date), r.location_id): r for r in silver.build_silver(raw).collect()}
    assert len(got) == 8
    assert got[("2026-01-01", "a")].temperature_2m_max == 31.0
    assert got[("2026-01-01", "a")].precipitation_class == "dry"
    assert got[("2026-01-02", "a")].precipitation_class == "moderate_rain"
    assert got[("2026-01-02", "a")].batch_id == B3
    assert got[("2026-01-03", "a")].precipitation_class == "heavy_rain"
    assert got[("2026-01-01", "b")].precipitation_class == "light_rain"
    assert got[("2026-01-03", "b")].precipitation_class == "heavy_rain"
    assert got[("2026-01-01", "c")].precipitation_class == "light_rain"
    assert got[("2026-01-01", "c")].ingested_at == dt.datetime(2026, 1, 5, 10)
    assert got[("2026-01-03", "d")].precipitation_class == "heavy_rain"


def test_gold_by_city_report_order(raw):
    rows = reports.warmest_cities(gold.gold_by_city_from_silver(silver.build_silver(raw))).collect()
    assert [r.location_id for r in rows] == ["c", "a", "b", "d"]
    a = rows[1]
    assert (a.total_days, a.avg_temperature_celsius, a.max_temperature_celsius, a.min_temperature_celsius) == (
        3, 24.17, 31.0, 17.0)
    assert (a.total_precipitation_mm, a.avg_max_wind_speed_kmh, a.dry_days, a.heavy_rain_days) == (25.0, 15.33, 1, 1)
    b = rows[2]
    assert (b.avg_temperature_celsius, b.total_precipitation_mm, b.avg_max_wind_speed_kmh, b.heavy_rain_days) == (
        19.5, 24.5, 7.33, 1)
    d = rows[3]
    assert d.state is None and d.avg_temperature_celsius is None and d.heavy_rain_days == 1


def test_daily_state_report_order_and_values(raw):
    rows = reports.daily_state_report(gold.gold_daily_state_from_silver(silver.build_silver(raw))).collect()
    got = [(str(r.weather_date), r.state, r.monitored_locations, r.avg_temperature_celsius, r.total_precipitation_mm,
            r.max_wind_speed_kmh, r.dry_locations, r.rainy_locations) for r in rows]
    assert got == [
        ("2026-01-03", "SP", 2, 20.75, 20.0, 20.0, 0, 2),
        ("2026-01-03", None, 1, None, None, None, 0, 1),
        ("2026-01-02", "SP", 2, 24.0, 24.75, 14.0, 0, 2),
        ("2026-01-01", "RJ", 1, 30.0, -1.0, 5.0, 0, 0),
        ("2026-01-01", "SP", 2, 23.0, 4.75, 12.0, 1, 0),
    ]


RULES = [
    (101, "bronze_daily_weather", "weather_date", "not_null", None, "error"),
    (102, "bronze_daily_weather", "location_id", "not_null", None, "error"),
    (103, "bronze_daily_weather", "batch_id", "not_null", None, "error"),
    (107, "silver_daily_weather", "precipitation_class", "accepted_values",
     ["dry", "light_rain", "moderate_rain", "heavy_rain"], "error"),
    (109, "gold_weather_by_city", "location_id", "not_null", None, "error"),
    (110, "gold_weather_by_city", "location_id", "unique", None, "error"),
    (111, "gold_weather_daily_state", "weather_date", "not_null", None, "error"),
    (112, "gold_weather_daily_state", "state", "not_null", None, "error"),
]
RULES_DDL = (
    "rule_id bigint, table_name string, column_name string, check_name string, "
    "accepted_values array<string>, severity string"
)


def test_check_suite_on_built_layers(spark, raw, scratch):
    layers = build_layers(spark, raw, scratch)
    rules = spark.createDataFrame(RULES, RULES_DDL)
    report = {r.rule_id: (r.failures, r.passed) for r in run_checks(spark, rules, layers, fail_on_error=False).collect()}
    assert report == {
        101: (1, False), 102: (1, False), 103: (1, False), 107: (0, True),
        109: (0, True), 110: (0, True), 111: (0, True), 112: (1, False),
    }


def test_renamed_city_fails_uniqueness(spark, raw):
    renamed = raw.withColumn(
        "line", F.when(F.col("line_number") == 5, F.regexp_replace("line", '"Alfa"', '"Alfa Nova"')).otherwise(F.col("line"))
    )
    s = silver.build_silver(renamed)
    tables = {
        "bronze_daily_weather": bronze.build_bronze(renamed),
        "silver_daily_weather": s,
        "gold_weather_by_city": gold.gold_by_city_from_silver(s),
        "gold_weather_daily_state": gold.gold_daily_state_from_silver(s),
    }
    rules = spark.createDataFrame(RULES, RULES_DDL)
    report = {r.rule_id: r.failures for r in check_suite(spark, rules, tables).collect()}
    assert report[110] == 1


def test_failing_error_rule_raises_after_report(spark, raw, scratch):
    from pluvio.operators.quality import DataCheckFailed

    layers = build_layers(spark, raw, scratch)
    rules = spark.createDataFrame(RULES, RULES_DDL)
    with pytest.raises(DataCheckFailed):
        run_checks(spark, rules, layers, fail_on_error=True)
    assert tables.read_table(spark, layers.check_report).count() == len(RULES)
