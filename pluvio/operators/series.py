"""Operators on daily series: consecutive runs, rolling sums, gaps, top-k.

All windows here are partitioned by a series key (a location).  Applied to
silver, which holds at most one row per location and day, a partition holds
at most one row per calendar day of history, however many raw versions a
busy location has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_number(day: Column | str) -> Column:
    """Days since 1970-01-01, for range windows over calendar days."""
    c = F.col(day) if isinstance(day, str) else day
    return F.datediff(c, F.lit("1970-01-01").cast("date"))


def consecutive_runs(df: DataFrame, keys: Sequence[str], day: str, value: str | None = None) -> DataFrame:
    """Maximal runs of consecutive calendar days per key (gaps and islands).

    ``df`` holds the qualifying rows, at most one per key and day.  Returns
    keys, run_start, run_end, run_days and, when ``value`` is given,
    run_total (its sum over the run).
    """
    w = Window.partitionBy(*keys).orderBy(day)
    island = F.date_sub(F.col(day), F.row_number().over(w))
    tagged = df.withColumn("__island", island)
    aggs = [
        F.min(day).alias("run_start"),
        F.max(day).alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("run_days"),
    ]
    if value is not None:
        aggs.append(F.sum(value).alias("run_total"))
    return tagged.groupBy(*keys, "__island").agg(*aggs).drop("__island")


def rolling_sum(
    df: DataFrame, keys: Sequence[str], day: str, value: str, days: int
) -> tuple[Column, Column]:
    """(sum, row count) of ``value`` over the ``days`` calendar days ending each row.

    Missing days add nothing; the sum skips NULL, is NULL when nothing
    remains and NaN when any value is NaN.
    """
    w = Window.partitionBy(*keys).orderBy(day_number(day)).rangeBetween(-(days - 1), 0)
    return F.sum(value).over(w), F.count(F.lit(1)).over(w)


def top_k(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so every map task forwards at most k rows per group: a
    group holding a large share of rows is cut down before it moves.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def next_in_series(keys: Sequence[str], day: str, col: str) -> Column:
    """Value of ``col`` in the next row of the same series by day."""
    return F.lead(col).over(Window.partitionBy(*keys).orderBy(day))


def previous_in_series(keys: Sequence[str], day: str, col: str) -> Column:
    """Value of ``col`` in the previous row of the same series by day."""
    return F.lag(col).over(Window.partitionBy(*keys).orderBy(day))
