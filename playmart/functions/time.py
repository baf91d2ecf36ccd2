"""Epoch conversions and calendar parts, all in UTC (see ``session.ensure_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds as a timestamp keeping the milliseconds."""
    return F.timestamp_millis(_col(ms))


def epoch_ms_to_seconds(ms: str | Column) -> Column:
    """Epoch milliseconds divided by 1000 with the fraction dropped (toward negative
    infinity), as a timestamp in whole seconds.  Integer arithmetic keeps it exact."""
    m = _col(ms)
    whole_seconds = ((m - F.pmod(m, F.lit(1000))) / F.lit(1000)).cast("bigint")
    return F.timestamp_seconds(whole_seconds)


def weekday_mon0(ts: str | Column) -> Column:
    """Monday 0 to Sunday 6 (the keyed profile)."""
    return F.weekday(_col(ts))


def weekday_sun0(ts: str | Column) -> Column:
    """Sunday 0 to Saturday 6 (the warehouse profile)."""
    return F.dayofweek(_col(ts)) - F.lit(1)


def weekday_sun1(ts: str | Column) -> Column:
    """Sunday 1 to Saturday 7 (the lake profile)."""
    return F.dayofweek(_col(ts))


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """Hour (from the timestamp, not its date), day of month, ISO-8601 week, month
    and calendar year.  The year is the calendar year, not the ISO week-year."""
    t = _col(ts)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
    }
