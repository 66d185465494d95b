"""Date and instant parsing and formatting, independent of the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

# yyyy-MM-ddTHH:mm[:ss[.fraction]] followed by Z or an offset +HH, +HHMM or +HH:MM.
_INSTANT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)"
    r"(Z|[+-]\d{2}(?::?\d{2})?)\z"
)


def iso_day(text: Column) -> Column:
    """Date of text written yyyy-MM-dd that is a real calendar day, else NULL."""
    return F.when(text.rlike(_DAY_PATTERN), text.try_cast("date"))


def iso_instant_to_utc(text: Column) -> Column:
    """UTC wall-clock ``timestamp_ntz`` of an ISO-8601 instant, else NULL.

    Text must carry a zone designator (Z or an offset); Spark's native cast
    then reads it as an instant, and the instant's microseconds since the
    epoch are laid onto the UTC wall clock.  ``10:00-03:00`` gives 13:00
    whatever the session time zone is.
    """
    instant = F.when(text.rlike(_INSTANT_PATTERN), text.try_cast("timestamp"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_iso_string(ts_utc_ntz: Column) -> Column:
    """Format a UTC wall-clock timestamp as yyyy-MM-ddTHH:mm:ss.ffffff+00:00."""
    return F.concat(F.date_format(ts_utc_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    c = F.col(day) if isinstance(day, str) else day
    return F.trunc(c, "month")


def utc_wall_clock(instant: Column) -> Column:
    """``timestamp_ntz`` holding the UTC wall-clock time of a ``timestamp`` instant.

    Independent of the session time zone: the instant's microseconds since
    the epoch are added to the zone-less epoch.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def wall_clock_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a naive wall-clock time, whatever the session zone.

    ``F.lit`` of a naive Python datetime builds an instant in the Python
    process's zone, which a later cast would shift by the session zone; going
    through text avoids both.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
