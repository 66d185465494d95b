"""Scalar rules: classification thresholds, rounding, instants, numbers, checks."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pluvio.functions import iso_day, iso_instant_to_utc, precipitation_class, round_half_away
from pluvio.operators.quality import accepted_values_failures, unique_failures
from pluvio.plans import bronze


def test_precipitation_class_thresholds(spark):
    cases = [(0.0, "dry"), (-0.0, "dry"), (-1.0, "light_rain"), (0.01, "light_rain"), (4.99, "light_rain"),
             (5.0, "moderate_rain"), (19.99, "moderate_rain"), (20.0, "heavy_rain"), (None, "heavy_rain"),
             (float("nan"), "heavy_rain")]
    df = spark.createDataFrame([(c[0],) for c in cases], "p double")
    got = [r.c for r in df.select(precipitation_class("p").alias("c")).collect()]
    assert got == [c[1] for c in cases]


def test_round_half_away_on_scaled_double(spark):
    df = spark.createDataFrame([(1.005,), (0.125,), (-0.125,), (2.675,), (None,)], "x double")
    got = [r.r for r in df.select(round_half_away("x").alias("r")).collect()]
    assert got == [1.0, 0.13, -0.13, 2.68, None]


def test_instant_offsets_become_utc(spark):
    df = spark.createDataFrame(
        [("2026-01-05T10:00:00.123456-03:00",), ("2026-01-05T10:00:00Z",), ("2026-01-05T10:00:00+00:00",),
         ("2026-01-05 10:00:00",), ("garbage",)],
        "s string",
    )
    got = [r.t for r in df.select(iso_instant_to_utc(F.col("s")).alias("t")).collect()]
    assert got == [dt.datetime(2026, 1, 5, 13, 0, 0, 123456), dt.datetime(2026, 1, 5, 10), dt.datetime(2026, 1, 5, 10),
                   None, None]


def test_instants_do_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([("2026-01-05T10:00:00-03:00",)], "s string")
        assert df.select(iso_instant_to_utc(F.col("s")).alias("t")).first().t == dt.datetime(2026, 1, 5, 13)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_calendar_days(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), ("05/03/2024",), ("2024-3-1",)], "s string")
    got = [r.d for r in df.select(iso_day(F.col("s")).alias("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None]


def _parse(spark, lines):
    raw = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "file_path string, line_number bigint, line string")
    return bronze.parse_raw_lines(raw).orderBy("line_number").collect()


def test_numbers_quoted_nan_and_null(spark):
    lines = [
        '{"temperature_2m_max": 4}',
        '{"temperature_2m_max": "3.5"}',
        '{"temperature_2m_max": NaN}',
        '{"temperature_2m_max": null}',
        '{"temperature_2m_max": "abc"}',
        '{"temperature_2m_max": "NaN"}',
    ]
    rows = _parse(spark, lines)
    assert rows[0].temperature_2m_max == 4.0 and rows[0].reason is None
    assert rows[1].temperature_2m_max == 3.5 and rows[1].reason is None
    assert rows[2].temperature_2m_max != rows[2].temperature_2m_max and rows[2].reason is None
    assert rows[3].temperature_2m_max is None and rows[3].reason is None
    assert rows[4].reason == "bad_number"
    assert rows[5].reason == "bad_number"


def test_reject_reasons_in_order(spark):
    # Made-up broken lines: a cut line, a bad day, a bad number, a bad instant.
    good = json.loads('{"time": "2024-03-01", "latitude": 1.5, "_ingested_at": "2024-03-03T00:00:00Z"}')
    lines = [
        '{"time": "2024-03-01", "latitude": 1.5, "_ingested_at": "2024-03-0',
        json.dumps({**good, "time": "2024-02-30", "latitude": "x"}),
        json.dumps({**good, "latitude": "x", "_ingested_at": "yesterday"}),
        json.dumps({**good, "_ingested_at": "yesterday"}),
        json.dumps(good),
        '{"a": 1} trailing',
        "",
    ]
    assert [r.reason for r in _parse(spark, lines)] == [
        "not_json", "bad_date", "bad_number", "bad_timestamp", None, "not_json", "not_json"]


def test_unique_and_accepted_values_counts(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "v string")
    assert unique_failures(df, "v").first().failures == 1
    df2 = spark.createDataFrame([("dry",), ("hail",), ("hail",), (None,)], "v string")
    assert accepted_values_failures(df2, "v", ["dry", "light_rain"]).first().failures == 1


def test_decimal_text_is_shortest_plain(spark):
    import random

    from pluvio.functions.numeric import decimal_text

    rng = random.Random(5)
    vals = [round(rng.uniform(-180, 180), rng.randint(1, 6)) for _ in range(20000)]
    vals += [-46.0, 0.0, 0.00098, -0.00001234, 12345678.5, 1e-05]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.s for r in df.select(decimal_text("x").alias("s")).collect()]
    for v, g in zip(vals, got):
        assert float(g) == v and "E" not in g and "e" not in g, (v, g)
        if abs(v) >= 1e-4:
            assert g == repr(v), (v, g)
