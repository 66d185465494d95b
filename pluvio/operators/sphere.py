"""Nearest points on a sphere, without comparing every point with every other.

Points are taken as places in space, on a sphere of radius 1, so neither poles
nor the date line need care.  Along curves that keep near points together, the
next few points of a group give each point a radius that surely holds its
nearest ones.  A grid whose cells are twice as wide then has them in at most
eight cells, and an equality join on cells finds them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: The grid at level 0 is one cell of this width; each level halves it.
WIDTH, LEVELS = 8.0, 24
#: Bits per axis of the curves that order the points.
CURVE_BITS = 13
#: Near points may lie far apart on one curve, hardly on all; so the curves start at different places.
SHIFTS = (0.0, 2 / 3, 4 / 3)
AXES = ("x", "y", "z")


def distance_km(a: str, b: str, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance by the haversine formula between two places, whose columns start with ``a`` and ``b``."""
    north, other_north = (F.radians(f"{side}latitude") for side in (a, b))
    east = F.radians(F.col(f"{a}longitude")) - F.radians(F.col(f"{b}longitude"))
    half = F.pow(F.sin((north - other_north) / 2), 2) + F.cos(north) * F.cos(other_north) * F.pow(F.sin(east / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def with_place(points: DataFrame) -> DataFrame:
    """Add x, y and z in [-1, 1] for latitude and longitude in degrees."""
    north, east = F.radians("latitude"), F.radians("longitude")
    return points.withColumns({"x": F.cos(north) * F.cos(east), "y": F.cos(north) * F.sin(east), "z": F.sin(north)})


def cell(axis: Column, level: Column | int) -> Column:
    """Number of the cell that holds a coordinate at a grid level."""
    return F.floor((axis + WIDTH / 2) * F.pow(F.lit(2.0), F.lit(level) if isinstance(level, int) else level) / WIDTH)


def _curve(shift: float) -> Column:
    """Place on a curve through all cells that finishes each block of cells before the next."""
    bits = []
    for i, axis in enumerate(AXES):
        number = F.floor((F.col(axis) + 1 + shift) * ((1 << CURVE_BITS) - 1) / 4)
        bits += [F.shiftleft(F.shiftright(number, b).bitwiseAND(F.lit(1)), 3 * b + i) for b in range(CURVE_BITS)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def nearest(points: DataFrame, groups: Sequence[str], name: str, k: int) -> DataFrame:
    """For every row of ``points`` itself (``place`` 0) and the ``k`` nearest rows of its group (1, 2, ...).

    ``points`` has ``groups``, ``name`` (unique in its group), latitude and
    longitude, none of them NULL or NaN.  Returns a row (a: the point, b: the
    other, km, place); equal distances are ordered by ``name``.  A group with
    ``k`` other rows or fewer returns them all.
    """
    number = F.row_number().over(Window.partitionBy(*groups).orderBy(name))
    rows = with_place(points).withColumn("number", number)
    place = F.struct(*AXES)
    reaches = []
    for i, shift in enumerate(SHIFTS):
        along = Window.partitionBy(*groups).orderBy(_curve(shift), "number")
        for j, (first, last) in enumerate([(1, k), (-k, -1)]):
            reaches.append(f"reach_{i}_{j}")
            rows = rows.withColumn(reaches[-1], F.collect_list(place).over(along.rowsBetween(first, last)))

    def reach(others: str) -> Column:
        """The longest straight distance to k points on one side of a curve; NULL if there are fewer."""
        squares = F.transform(others, lambda o: sum((F.pow(F.col(axis) - o[axis], 2) for axis in AXES), F.lit(0.0)))
        return F.when(F.size(others) == k, F.sqrt(F.array_max(squares)))

    radius = F.coalesce(F.least(*map(reach, reaches)), F.lit(2.0)) * (1 + 1e-9) + 1e-9
    level = F.least(F.floor(F.log2(WIDTH / 2 / F.col("radius"))), F.lit(LEVELS)).cast("int")
    rows = rows.withColumn("radius", radius).withColumn("level", level).drop(*reaches)

    # Plain columns, of which only those that the caller reads are shuffled; structs would go as a whole.
    def named(side: str) -> list[Column]:
        return [F.col(c).alias(f"{side}_{c}") for c in [*points.columns, "number"] if c not in groups]

    sides = {axis: F.array_distinct(F.array(*[cell(F.col(axis) + sign * F.col("radius"), F.col("level")) for sign in (-1, 1)])) for axis in AXES}
    asked = rows.select(*named("a"), *groups, "level", "radius", *[sides[axis].alias(axis) for axis in AXES])
    for axis in AXES:
        asked = asked.withColumn(axis, F.explode(axis))
    levels = rows.groupBy(*groups).agg(F.collect_set("level").alias("levels"))
    held = rows.drop("level", "radius").join(levels, [*groups]).withColumn("level", F.explode("levels"))
    held = held.select(*named("b"), *groups, "level", *[cell(F.col(axis), F.col("level")).alias(axis) for axis in AXES])

    km = F.when(F.col("a_number") == F.col("b_number"), F.lit(-1.0)).otherwise(distance_km("a_", "b_"))
    order = Window.partitionBy(*groups, f"a_{name}").orderBy("km", "b_number")
    found = asked.join(held, [*groups, "level", *AXES]).withColumn("km", km)
    # Cells reach far beyond the radius; self has -1 km and always passes.
    found = found.where(2 * F.sin(F.col("km") / (2 * EARTH_RADIUS_KM)) <= F.col("radius") + 1e-9)
    # A bound on the bare row number lets every task drop far rows before they are shuffled.
    found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    a, b = (F.struct(*[F.col(c if c in groups else f"{side}_{c}").alias(c) for c in points.columns]).alias(side) for side in "ab")
    return found.select(a, b, "km", (F.col("place") - 1).alias("place"))
