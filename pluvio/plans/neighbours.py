"""Temperatures beside those of the nearest locations, to expose faulty sensors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.sphere import nearest
from pluvio.plans.silver import silver_daily_weather

NEIGHBOURS = 5
#: What one more segment of a series costs, in squared degrees.
PENALTY = 100.0

SHIFTS = "location_id string, start_date date, end_date date, days long, mean_difference double, shift double"


def neighbour_temperatures(silver: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Each silver row's mean temperature and that of the ``k`` nearest locations on the same day.

    Rows without a mean temperature or coordinates take no part.  A row without
    neighbours has 0 of them and NULL for their distance and mean.
    """
    measures = ["temperature_2m_mean", "latitude", "longitude"]
    known = silver.select("weather_date", "location_id", *measures)
    for column in measures:
        known = known.where(F.col(column).isNotNull() & ~F.isnan(column))
    other = F.col("place") > 0
    return (
        nearest(known, ["weather_date"], "location_id", k)
        .groupBy("a.location_id", "a.weather_date")
        .agg(
            F.max(F.when(~other, F.col("b.temperature_2m_mean"))).alias("temperature_2m_mean"),
            F.count_if(other).cast("int").alias("neighbours"),
            F.max(F.when(other, F.col("km"))).alias("farthest_km"),
            F.avg(F.when(other, F.col("b.temperature_2m_mean"))).alias("neighbour_mean"),
        )
    )


def cheapest_segments(values: np.ndarray, penalty: float) -> list[int]:
    """Where the segments of ``values`` start that have the least squared error plus ``penalty`` each.

    The best division up to each value is built from those up to earlier ones.
    A start that can't become the cheapest any more is dropped, so long series
    of few segments take little more than one step per value.
    """
    sums = np.concatenate([[0.0], np.cumsum(values)])
    squares = np.concatenate([[0.0], np.cumsum(values**2)])
    cost, previous = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    cost[0] = -penalty
    starts = np.array([0])
    for end in range(1, len(values) + 1):
        length, total = end - starts, sums[end] - sums[starts]
        error = cost[starts] + np.maximum(squares[end] - squares[starts] - total**2 / length, 0)
        best = int(error.argmin())
        cost[end], previous[end] = error[best] + penalty, starts[best]
        starts = np.append(starts[error <= cost[end] + 1e-9 * abs(cost[end])], end)
    found, at = [], len(values)
    while at:
        at = int(previous[at])
        found.append(at)
    return found[::-1]


def level_shifts(compared: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Segments of each location's difference to its neighbours between which the level jumps.

    ``compared`` has the columns of :func:`neighbour_temperatures`.  A location
    has at most one value per day, so its series fits one task.
    """

    def divide(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("weather_date", ignore_index=True)
        values = (series["temperature_2m_mean"] - series["neighbour_mean"]).to_numpy(float)
        starts = cheapest_segments(values - values.mean(), penalty)
        ends = [*starts[1:], len(values)]
        means = np.array([values[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame(
            {
                "location_id": series["location_id"].iat[0],
                "start_date": series["weather_date"].iloc[starts].to_numpy(),
                "end_date": series["weather_date"].iloc[[b - 1 for b in ends]].to_numpy(),
                "days": [b - a for a, b in zip(starts, ends)],
                "mean_difference": means,
                "shift": [None, *np.diff(means)],
            }
        )

    return compared.where("neighbours > 0").groupBy("location_id").applyInPandas(divide, SHIFTS)


def neighbour_temperature_check(spark: SparkSession, data_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """Every silver day's mean temperature beside that of the nearest locations."""
    return neighbour_temperatures(silver_daily_weather(spark, data_dir), k)


def temperature_level_shifts(spark: SparkSession, data_dir: str, penalty: float = PENALTY) -> DataFrame:
    """Lasting jumps of a location's temperature relative to its neighbours."""
    return level_shifts(neighbour_temperature_check(spark, data_dir), penalty)
