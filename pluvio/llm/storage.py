"""Staged tables and exact global positions, shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.session import fresh_folder

#: ``monotonically_increasing_id`` keeps a row's number within its partition in so many low bits.
ROW_BITS = 33


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's shared work folder and read it back.

    This cuts the lineage: later steps, and recomputation after a lost
    executor, start from the written files.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_position(df: DataFrame, order: list[str | Column], name: str, label: str) -> DataFrame:
    """Add ``name``: the row's 0-based place among all rows in ``order``.

    Rows are range-partitioned, sorted and written together with the id that
    Spark gives each row, which holds its partition and its place there.  Only
    one count per partition is then summed in order, so no task sees more than
    its own range.  ``order`` has to tell rows apart for reruns to agree.
    """
    ids = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    stored = stage(ids.withColumn("_part", F.shiftright("_at", ROW_BITS)), label)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = stored.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = before.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return stored.join(before, "_part").withColumn(name, place).drop("_part", "_at", "_before")



def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
