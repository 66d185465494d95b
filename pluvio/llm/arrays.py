"""Running totals and the like over array columns, in time that grows with the array's length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements handled by one fold; a fold copies its result with each of them.
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, merge: Callable[[Column, Column], Column], first: Column) -> Column:
    """For each element of ``values``, all up to it merged in order; ``first`` has the elements' type and changes nothing.

    A fold over the whole array would copy an ever longer result.  So blocks are
    folded apart, and then the blocks' last results.
    """

    def fold(some: Column) -> Column:
        return F.aggregate(some, F.array(first), lambda all_, value: F.concat(all_, F.array(merge(F.element_at(all_, -1), value))))

    def joined(blocks: Column) -> Column:
        before = fold(F.transform(blocks, lambda block: F.element_at(block, -1)))

        def after(block: Column, so_far: Column) -> Column:
            return F.transform(F.slice(block, 2, F.size(block)), lambda x: merge(so_far, x))

        return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), after))

    def blocked(values: Column) -> Column:
        count = F.greatest(F.ceil(F.size(values) / BLOCK), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(1), count), lambda b: fold(F.slice(values, (b - 1) * BLOCK + 1, F.lit(BLOCK))))

    return let(let(values, blocked), joined)
