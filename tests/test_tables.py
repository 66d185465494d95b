"""Tables that are replaced as a whole, or not at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pluvio.plans import incremental
from pluvio.plans.bronze import build_bronze
from pluvio.plans.silver import build_silver
from pluvio.sources import fs, tables


def _values(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_write_that_stops_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/t"
    with pytest.raises(FileNotFoundError):
        tables.read_table(spark, path)
    tables.write_table(spark.range(5), path)
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        tables.write_table(broken, path)
    assert _values(tables.read_table(spark, path)) == [(i,) for i in range(5)]
    fs.write_new(spark, f"{path}/_commits/{2:09d}", '{"schema": ')  # a commit that was cut off
    assert tables.read_table(spark, path).count() == 5
    tables.write_table(tables.read_table(spark, path).where("id > 2"), path)  # from the table itself
    assert _values(tables.read_table(spark, path)) == [(3,), (4,)]
    assert len(tables.unused_folders(spark, path)) == 2
    tables.write_table(spark.range(0), path)
    assert tables.read_table(spark, path).columns == ["id"] and tables.read_table(spark, path).isEmpty()


def test_partitions_are_replaced_together(spark, scratch):
    path = f"{scratch}/p"
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "day int, v string")
    tables.write_table(rows, path, "day")
    old = tables.read_table(spark, path)
    tables.write_table(rows.where("day = 2").withColumn("v", F.lit("new")), path, "day")
    assert _values(tables.read_table(spark, path)) == [(1, "a"), (1, "b"), (2, "new"), (None, "d")]
    assert _values(old) == [(1, "a"), (1, "b"), (2, "c"), (None, "d")]  # readers that had begun go on
    assert _values(tables.read_table(spark, path, [2])) == [(2, "new")]
    assert tables.read_table(spark, path, [7]).count() == 0


def test_a_merge_that_stops_changes_no_day(spark, sf001, scratch, monkeypatch):
    raw = tables.raw_lines(spark, sf001)
    half = F.crc32("file_path") % 2 == 0
    path = f"{scratch}/silver"
    incremental.write_silver_store(build_silver(raw.where(half)), path)
    before = _values(incremental.read_silver_store(spark, path))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(fs, "write_new", stop)
        with pytest.raises(RuntimeError):
            incremental.merge_into_silver(spark, path, build_bronze(raw.where(~half)))
    assert _values(incremental.read_silver_store(spark, path)) == before
    incremental.merge_into_silver(spark, path, build_bronze(raw.where(~half)))
    assert _values(incremental.read_silver_store(spark, path)) == _values(build_silver(raw))
