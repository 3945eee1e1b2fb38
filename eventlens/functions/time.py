"""Event-time expressions.

Times arrive as integer epoch seconds or milliseconds in UTC. Window bounds are
computed in integer arithmetic on those values, which keeps them inside
whole-stage codegen and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_ts(c) -> Column:
    """Epoch seconds as a timestamp (an instant, shown in UTC)."""
    return F.timestamp_seconds(_col(c))


def millis_ts(c) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(_col(c))


def floor_to(c, step: int) -> Column:
    """Largest multiple of ``step`` not above ``c`` (also for negative values)."""
    c = _col(c)
    return c - F.pmod(c, F.lit(step))


def window_end_ts(start, size: int, unit: str = "s") -> Column:
    """Exclusive end of a window starting at ``start`` (epoch units) as a timestamp."""
    end = _col(start) + F.lit(size)
    return seconds_ts(end) if unit == "s" else millis_ts(end)


def utc_day(epoch_s) -> Column:
    """UTC calendar date of an epoch-seconds value, whatever the session zone."""
    return F.date_from_unix_date(F.floor(_col(epoch_s) / F.lit(86400)).cast("int"))
