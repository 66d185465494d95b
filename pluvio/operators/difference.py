"""Differences between two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checksums(table: DataFrame, part: str) -> DataFrame:
    """(part, rows, checksum) for every value of column ``part``, whatever order the rows are in.

    Hashes skip nulls, so each row's hash also covers which columns are null.
    """
    columns = [F.col(c) for c in table.columns]
    row = F.xxhash64(*columns, *[c.isNull() for c in columns])
    return table.groupBy(part).agg(F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(20,0)")).alias("checksum"))


def unequal_parts(old: DataFrame, new: DataFrame, part: str) -> DataFrame:
    """Values of ``part`` whose :func:`checksums` differ or that only one side has."""
    one_side = old.withColumn("side", F.lit(1)).unionByName(new.withColumn("side", F.lit(-1)))
    return one_side.groupBy(part, "rows", "checksum").agg(F.sum("side").alias("side")).where("side != 0").select(part).distinct()


def compare_rows(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Rows that differ: the key, ``change`` and ``changed_columns``.

    ``change`` is added, removed or changed, and only a changed row lists
    columns (in the table's order, comma-joined; otherwise empty).  Keys are
    unique and not null.  Two nulls or two NaNs are equal.
    """
    others = [c for c in new.columns if c not in key]
    joined = old.select(*key, F.struct(*others).alias("old")).join(new.select(*key, F.struct(*others).alias("new")), key, "full")
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    differing = [F.when(both & ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in others]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    compared = joined.select(*key, change.alias("change"), F.concat_ws(",", *differing).alias("changed_columns"))
    return compared.where("change != 'changed' or changed_columns != ''")
