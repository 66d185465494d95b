"""Stacking batches of rows that may not share every column."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns become NULL.

    Meant for separate batches (earlier landings and new records); rows of
    one batch already share a DataFrame and need no union.
    """
    if not frames:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
