"""Incremental maintenance gives the same tables as a full rebuild."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.plans import gold, incremental, publish, silver
from pluvio.plans.bronze import build_bronze
from pluvio.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.1")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("split", [dt.date(2024, 7, 1), dt.date(2025, 3, 1)])
def test_upsert_merge_equals_full_silver(spark, data_dir, split):
    merged = incremental.silver_upsert_merge(spark, data_dir, split)
    _same(merged, silver.silver_daily_weather(spark, data_dir))


def test_gold_incremental_equals_full_gold(spark, data_dir):
    inc = incremental.gold_city_incremental(spark, data_dir, dt.date(2025, 1, 1))
    _same(inc, gold.gold_weather_by_city(spark, data_dir))


def test_backfill_matches_full_build_in_range(spark, data_dir):
    lo, hi = dt.date(2024, 6, 1), dt.date(2024, 6, 30)
    got = incremental.backfill_date_range(spark, data_dir, lo, hi)
    full = gold.gold_weather_daily_state(spark, data_dir).where(F.col("weather_date").between(lo, hi))
    _same(got, full)


def test_as_of_is_monotone_and_change_feed(spark, data_dir):
    b = build_bronze(tables.raw_lines(spark, data_dir)).cache()
    t1, t2 = dt.datetime(2024, 9, 1), dt.datetime(2025, 3, 1)
    old = incremental.silver_at(b, t1)
    new = incremental.silver_at(b, t2)
    assert old.select(*S.SILVER_KEY).exceptAll(new.select(*S.SILVER_KEY)).count() == 0
    feed = incremental.change_feed(b, t1, t2)
    inserts = feed.where("change_type = 'insert'").count()
    assert inserts == new.count() - old.count()
    unchanged = new.select(*S.SILVER_COLUMNS).exceptAll(old.select(*S.SILVER_COLUMNS)).count()
    assert feed.count() == unchanged


def test_publish_round_trip(spark, data_dir, scratch):
    g = gold.gold_weather_daily_state(spark, data_dir)
    folder = os.path.join(scratch, "published")
    report = publish.publish_partitions(g, folder)
    _same(publish.read_published(spark, folder), g)
    assert report.agg(F.sum("rows")).first()[0] == g.count()


def test_cutoff_does_not_depend_on_session_zone(spark, data_dir):
    b = build_bronze(tables.raw_lines(spark, data_dir))
    cutoff = dt.datetime(2024, 9, 1, 12, 0)
    utc = incremental.silver_at(b, cutoff).count()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert incremental.silver_at(b, cutoff).count() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
