"""Weather-specific column rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (exclusive) of the light and moderate precipitation classes, in mm.
LIGHT_RAIN_BELOW_MM = 5.0
MODERATE_RAIN_BELOW_MM = 20.0


def precipitation_class(
    precipitation: Column | str,
    light_below: float = LIGHT_RAIN_BELOW_MM,
    moderate_below: float = MODERATE_RAIN_BELOW_MM,
) -> Column:
    """Label a daily precipitation total; the first matching rule wins.

    ``= 0`` (also -0.0) is dry, below ``light_below`` (negatives too) is
    light_rain, below ``moderate_below`` is moderate_rain and anything else is
    heavy_rain.  NULL and NaN fail every comparison and so fall through to
    heavy_rain, as the silver model defines.
    """
    p = F.col(precipitation) if isinstance(precipitation, str) else precipitation
    return (
        F.when(p == 0, F.lit("dry"))
        .when(p < light_below, F.lit("light_rain"))
        .when(p < moderate_below, F.lit("moderate_rain"))
        .otherwise(F.lit("heavy_rain"))
    )
