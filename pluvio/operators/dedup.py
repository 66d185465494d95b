"""Keep the newest version of each key.

Implemented as ``row_number() over (partition by key order by ...) = 1``.
Spark plans this with a partial ``WindowGroupLimit`` before the shuffle, so
each map task forwards at most one row per key and partition; a key with many
versions does not concentrate its whole history in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_rank(keys: Sequence[str], order: Sequence[Column]) -> Column:
    """row_number() over the versions of each key, newest first."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def newest_first(columns: Sequence[str]) -> list[Column]:
    """Descending order on each column with NULL ranked lowest."""
    return [F.col(c).desc_nulls_last() for c in columns]


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """One whole row per key: the first by ``order`` (then ``tie_break``).

    Fields are never merged across versions, so a winning NULL stays NULL.
    ``tie_break`` columns only make the choice among otherwise equal rows
    deterministic.
    """
    full = list(order) + newest_first(tie_break)
    rn = "__version_rank"
    return df.withColumn(rn, version_rank(keys, full)).where(F.col(rn) == 1).drop(rn)


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key is NULL; empty strings pass."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)
