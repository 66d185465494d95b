"""Numeric helpers with explicit NULL and NaN semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, half away from zero, on the scaled double.

    The value is multiplied by ``10**digits`` in double arithmetic, rounded to
    a whole number and divided back, so ``1.005`` gives ``1.0`` (the product is
    100.49999...) and ``-0.125`` gives ``-0.13``.  ``F.round(x, 2)`` rounds the
    decimal text instead and disagrees on such values.  NULL and NaN pass
    through unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.round(c * F.lit(scale)) / F.lit(scale)


def is_nan(col: Column | str) -> Column:
    """True when the value is NaN, false otherwise (NULL gives false)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.isnan(c), F.lit(False))


def is_missing(col: Column | str) -> Column:
    """True when the value is NULL or NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.isnan(c)


def decimal_text(col: Column | str) -> Column:
    """Shortest round-trip text of a double in plain decimal form (-46.0, 0.00098).

    Spark writes the shortest digits but switches to an exponent below 1e-3
    and from 1e7 on; there the value goes through an exact decimal instead,
    with trailing zeros trimmed and at least one decimal kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    plain = c.cast("string")
    scaled = F.regexp_replace(c.cast("decimal(38,18)").cast("string"), "0+$", "")
    scaled = F.when(scaled.endswith("."), F.concat(scaled, F.lit("0"))).otherwise(scaled)
    exponent = plain.contains("E") & ~F.isnan(c) & (F.abs(c) < F.lit(1e20))
    return F.when(exponent, scaled).otherwise(plain)
