"""Gold history and file retention against builds from fewer files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.plans import gold, history, incremental, retention, silver
from pluvio.sources import tables
from tests.conftest import data_root


def _rows(df):
    """Rows by group; rounded means and sums may differ by 0.01."""
    return {tuple(r[c] for c in S.GOLD_CITY_KEY): [r[c] for c in S.GOLD_CITY_COLUMNS[4:]] for r in df.collect()}


def _same(a, b):
    assert set(a) == set(b)
    for key, row in a.items():
        for x, y in zip(row, b[key]):
            assert x == y or (x != x and y != y) or abs(x - y) <= 0.011, (key, row, b[key])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_a_build_at_each_date(spark, folder):
    data = os.path.join(data_root(), folder)
    past = history.gold_weather_by_city_history(spark, data)
    assert past.columns == history.HISTORY_COLUMNS
    dates = sorted(r[0] for r in past.select("run_date").distinct().collect())
    raw = tables.raw_lines(spark, data).withColumn("run", incremental.run_date(F.col("file_path")))
    for date in (dates[0], dates[len(dates) // 3], dates[-1]):
        built = gold.gold_by_city_from_silver(silver.build_silver(raw.where(F.col("run") <= date).drop("run")))
        _same(_rows(past.where(F.col("run_date") == date)), _rows(built))
    assert isinstance(dates[0], dt.date)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_needed_files_alone_build_the_same_silver(spark, folder, scratch):
    raw = tables.raw_lines(spark, os.path.join(data_root(), folder))
    needs = retention.file_needs(raw)
    assert needs.agg(F.sum("lines")).first()[0] == raw.count()
    kept = silver.build_silver(raw.join(needs.where("needed"), "file_path", "left_semi"))
    whole = silver.build_silver(raw)
    assert kept.exceptAll(whole).isEmpty() and whole.exceptAll(kept).isEmpty()
    copied = retention.archive_unneeded(raw, needs, f"file://{scratch}/archive", f"{scratch}/report")
    assert copied.count() == needs.where("not needed").count()
