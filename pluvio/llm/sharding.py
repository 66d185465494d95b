"""Shards that follow a Hilbert curve through the documents' metadata.

Each metadata column is quantised into bins that hold about equally many rows.
The bins are coordinates, the Hilbert curve visits all of them without jumps,
and the shards are runs of equal length along it.  A shard therefore covers a
small box in every column, and its files' minima and maxima let a reader skip
most files for a filter on any of the columns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pluvio.llm.storage import stage, unused_name, with_position

#: Fine cells between a column's minimum and maximum; rows are counted per cell.
CELLS = 1 << 16
#: Bits of each coordinate on the curve.
CURVE_BITS = 8


def hilbert_index(coordinates: list[np.ndarray], bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with ``bits``-bit coordinates.

    The transform works on whole arrays: from the highest bit down it mirrors
    or swaps the lower bits of the first axis, then takes the Gray code across
    the axes and interleaves their bits.
    """
    x = [np.array(c, dtype=np.int64) for c in coordinates]
    for high in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            set_ = (x[i] & high) != 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & (high - 1))
            x[0] = np.where(set_, x[0] ^ (high - 1), x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for high in (1 << b for b in range(bits - 1, 0, -1)):
        flip = np.where((x[-1] & high) != 0, flip ^ (high - 1), flip)
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            index = (index << 1) | (((axis ^ flip) >> b) & 1)
    return index


def _with_numbers(df: DataFrame, dimensions: list[str]) -> tuple[DataFrame, list[Column]]:
    """An increasing number for each dimension; a text's is its place among the column's different texts."""
    numbers = []
    for i, name in enumerate(dimensions):
        if isinstance(df.schema[name].dataType, StringType):
            text, place = unused_name(df, f"text{i}"), unused_name(df, f"place{i}")
            texts = df.select(F.col(name).alias(text)).where(F.col(text).isNotNull()).distinct()
            places = stage(with_position(texts, [text], place, "texts"), "text_places")
            df = df.join(places, F.col(name) == F.col(text), "left").drop(text)
            numbers.append(F.col(place).cast("double"))
        else:
            value = F.col(name).cast("double")
            numbers.append(F.when(F.isnan(value), None).otherwise(value))
    return df, numbers


def _coordinates(df: DataFrame, numbers: list[Column], bits: int) -> tuple[list[Column], np.ndarray]:
    """A fine cell per number, and each cell's bin; nulls are in cell 0.

    The counts that fix the bins have at most CELLS + 1 rows per number, so
    collecting them is bounded whatever the size of the table.
    """
    ends = df.agg(*[f(n).alias(f"{k}{i}") for i, n in enumerate(numbers) for k, f in (("low", F.min), ("high", F.max))]).first()
    cells = []
    for i, number in enumerate(numbers):
        low, high = ends[f"low{i}"] or 0.0, ends[f"high{i}"] or 0.0
        share = (number - low) / (high - low) if high > low else number * 0
        cells.append(F.coalesce(F.floor(share * (CELLS - 1)).cast("int") + 1, F.lit(0)))
    pairs = F.array(*[F.struct(F.lit(i).alias("axis"), c.alias("cell")) for i, c in enumerate(cells)])
    counts = df.select(F.inline(pairs)).groupBy("axis", "cell").count().toPandas()
    table = np.zeros((len(numbers), CELLS + 1), dtype=np.int64)
    table[counts["axis"], counts["cell"]] = counts["count"]
    before = np.cumsum(table, axis=1) - table
    return cells, (before << bits) // np.maximum(table.sum(axis=1, keepdims=True), 1)


def assign_shards(df: DataFrame, dimensions: list[str], ties: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0).

    Rows are ordered by their place on the curve, then by ``ties``, and cut into
    runs whose row counts differ by one at most, whatever the values: a hot
    value only spreads over several shards.  ``df`` should hold metadata, not
    texts, as its rows are sorted.  With an empty table nothing is assigned.
    """
    columns = df.columns
    df, numbers = _with_numbers(df, dimensions)
    cells, bins = _coordinates(df, numbers, CURVE_BITS)

    @F.pandas_udf("long")
    def place(*cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index([bins[i][c] for i, c in enumerate(cells)], CURVE_BITS))

    rows = df.count()
    ordered = with_position(df.select(*columns, place(*cells).alias("_curve")), ["_curve", *ties], "_place", "curve")
    shard = F.expr(f"_place * {shards} div {max(rows, 1)}")
    first = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return (
        ordered.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("_place") - first).cast("long"))
        .drop("_curve", "_place")
    )


def write_shards(rows: DataFrame, path: str) -> None:
    """Write ``rows`` (with shard and slot) as one folder per shard, files sorted by slot."""
    ordered = rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
