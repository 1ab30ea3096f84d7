"""Exact time arithmetic in microseconds. Timestamps without a time zone are treated as UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def to_micros(timestamp: Column | str) -> Column:
    """Convert a ``timestamp`` or ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return F.unix_micros(F.to_timestamp(timestamp))


def to_timestamp_ntz(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return F.timestamp_micros(micros).cast("timestamp_ntz")


def floor_to(micros: Column, width: Column | int) -> Column:
    """Round a time down to a multiple of ``width`` microseconds, even before the epoch."""
    return micros - F.pmod(micros, width)


def ceil_to(micros: Column, width: Column | int) -> Column:
    """Round a time up to a multiple of ``width`` microseconds."""
    return micros + F.pmod(-micros, width)


def midpoint(start: Column | str, end: Column | str) -> Column:
    """Return the ``timestamp_ntz`` midpoint, rounding its microsecond offset half to even.

    Spark's interval division rounds half up, which would bias every odd span towards its end.
    """
    start_micros = to_micros(start)
    span = to_micros(end) - start_micros
    return to_timestamp_ntz(
        start_micros + F.shiftright(span, 1) + (span % 4 == 3).cast("long")
    )


def year_week_columns(
    timestamp: Column | str, iso_year: bool = False
) -> dict[str, Column]:
    """Return ``year`` and ``week`` columns, where ``week`` is the ISO week number.

    With the calendar year, a week spanning New Year is split in two and both ends of a year may
    share week 1. With ``iso_year``, each pair identifies one contiguous week.
    """
    year = (
        F.date_part(F.lit("YEAROFWEEK"), timestamp) if iso_year else F.year(timestamp)
    )
    return {"year": year, "week": F.weekofyear(timestamp)}
