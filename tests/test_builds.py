"""Differences between stored builds, on small tables made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pluvio.operators.difference import checksums, compare_rows, unequal_parts
from pluvio.plans import builds, silver


def test_a_build_differs_only_where_rows_were_changed(spark, sf001, scratch):
    rows = silver.silver_daily_weather(spark, sf001).where("state is not null").checkpoint()
    days = [r[0] for r in rows.select("weather_date").distinct().orderBy("weather_date").limit(3).collect()]
    assert len(days) == 3
    first, second, third = (F.col("weather_date") == day for day in days)
    # The first day loses a column's value, the second all rows, and the third gets another location.
    edited = rows.where(~second).withColumn("state", F.when(~first, F.col("state")))
    new_place = rows.where(third).orderBy("location_id").limit(1).withColumn("location_id", F.lit("new"))
    builds.store_build(rows, f"{scratch}/old")
    builds.store_build(edited.unionByName(new_place), f"{scratch}/new")
    assert builds.differing_days(spark, f"{scratch}/old", f"{scratch}/new") == days
    found = builds.build_difference(spark, f"{scratch}/old", f"{scratch}/new")
    keys = rows.select("weather_date", "location_id").collect()
    expected = [(d, place, "changed", "state") for d, place in keys if d == days[0]]
    expected += [(d, place, "removed", "") for d, place in keys if d == days[1]] + [(days[2], "new", "added", "")]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    # Days that stayed the same are not read.
    assert len({file.split("part=")[1].split("/")[0] for file in found.inputFiles()}) == 3


def test_equal_builds_and_empty_builds(spark, sf001, scratch):
    rows = silver.silver_daily_weather(spark, sf001)
    for name, build in {"a": rows, "b": rows.repartition(5), "none": rows.where("false")}.items():
        builds.store_build(build, f"{scratch}/{name}")
    assert builds.build_difference(spark, f"{scratch}/a", f"{scratch}/b").collect() == []
    removed = builds.build_difference(spark, f"{scratch}/a", f"{scratch}/none").collect()
    assert len(removed) == rows.count() and {r["change"] for r in removed} == {"removed"}


def test_a_value_that_moves_to_another_column_is_a_difference(spark):
    day = dt.date(2024, 1, 1)
    old, new = (spark.createDataFrame([(day, 1, *values)], "day date, id int, a double, b double") for values in ((None, 5.0), (5.0, None)))
    assert unequal_parts(checksums(old, "day"), checksums(new, "day"), "day").count() == 1
    assert compare_rows(old, new, ["day", "id"]).first()["changed_columns"] == "a,b"
    nan = old.withColumn("a", F.lit(float("nan")))
    assert compare_rows(nan, nan, ["day", "id"]).count() == 0
