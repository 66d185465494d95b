"""Column-level building blocks: every function maps Columns to a Column.

All of them compile to native Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from pluvio.functions.numeric import (
    is_missing,
    is_nan,
    round_half_away,
)
from pluvio.functions.rawjson import (
    is_decimal_text,
    json_token,
    token_kind,
    value_kind,
)
from pluvio.functions.timefmt import (
    iso_day,
    iso_instant_to_utc,
    month_start,
    utc_iso_string,
)
from pluvio.functions.weather import precipitation_class

__all__ = [
    "is_missing",
    "is_nan",
    "round_half_away",
    "is_decimal_text",
    "json_token",
    "token_kind",
    "value_kind",
    "iso_day",
    "iso_instant_to_utc",
    "month_start",
    "utc_iso_string",
    "precipitation_class",
]
