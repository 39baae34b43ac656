"""Time helpers: naive local times to UTC, and day boundaries in UTC.

Jobs run with the session time zone set to UTC (see ``dayloom.session``), so
a UTC wall-clock time cast to TIMESTAMP is the instant itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc(local_ts: Column, tz: Column | str | None = None, default_tz: str = "UTC") -> Column:
    """Read a naive wall-clock time in an IANA zone and return the UTC instant.

    A wall time that occurs twice (clocks set back) takes the earlier instant;
    one that does not exist (clocks set forward) is shifted forward by the gap.
    A null zone means ``default_tz``.
    """
    zone = tz if isinstance(tz, Column) else F.lit(tz or default_tz)
    zone = F.coalesce(zone, F.lit(default_tz))
    utc_wall = F.convert_timezone(zone, F.lit("UTC"), local_ts.cast("timestamp_ntz"))
    return utc_wall.cast("timestamp")


def day_start(date_col: Column) -> Column:
    """Midnight UTC at the start of a DATE."""
    return date_col.cast("timestamp")


def seconds_between(end: Column, start: Column) -> Column:
    """``end - start`` in seconds as a double, fractions kept (microsecond exact)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
