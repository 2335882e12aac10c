"""Calendar dates and months of instants at a fixed UTC offset.

Report dates are local to a fixed offset (``+03:00`` by default): 21:30 UTC on
12 September is 13 September.  The helpers compute dates from epoch
microseconds, so the session time zone never changes a result, and they turn a
local day or month into a half-open instant range so that a filter on the raw
timestamp still reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_OFFSET = "+03:00"
_OFFSET = re.compile(r"^(?:UTC|GMT)?([+-])(\d{1,2})(?::?(\d{2}))?$")
_MICROS_PER_DAY = 86_400_000_000


def parse_offset(offset: str) -> dt.timezone:
    """Parse ``+03:00``, ``-0530``, ``UTC+3`` or ``Z`` into a fixed ``timezone``."""
    if offset in ("Z", "UTC", "GMT", "+00:00"):
        return dt.timezone.utc
    m = _OFFSET.match(offset.strip())
    if not m:
        raise ValueError(f"not a fixed UTC offset: {offset!r}")
    sign = -1 if m.group(1) == "-" else 1
    delta = dt.timedelta(hours=int(m.group(2)), minutes=int(m.group(3) or 0))
    return dt.timezone(sign * delta)


def _offset_micros(offset: str) -> int:
    return int(parse_offset(offset).utcoffset(None).total_seconds()) * 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts: Column | str, offset: str = DEFAULT_OFFSET) -> Column:
    """Calendar date of an instant (TIMESTAMP) at a fixed offset, independent of the session zone."""
    shifted = F.unix_micros(_col(ts)) + F.lit(_offset_micros(offset))
    return F.date_from_unix_date(F.floor(shifted / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_month_start(ts: Column | str, offset: str = DEFAULT_OFFSET) -> Column:
    """First day of the calendar month of an instant at a fixed offset."""
    return F.trunc(local_date(ts, offset), "month")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down (negative when ``end`` is earlier)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(60_000_000)).cast("long")


def local_day_range(day: dt.date | str, offset: str = DEFAULT_OFFSET) -> tuple[dt.datetime, dt.datetime]:
    """Instants bounding a local calendar day, as ``[start, end)`` aware datetimes."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    start = dt.datetime(d.year, d.month, d.day, tzinfo=parse_offset(offset))
    return start, start + dt.timedelta(days=1)


def local_month_range(year: int, month: int, offset: str = DEFAULT_OFFSET) -> tuple[dt.datetime, dt.datetime, int]:
    """Instants bounding a local calendar month as ``[start, end)``, with its number of days."""
    tz = parse_offset(offset)
    start = dt.datetime(year, month, 1, tzinfo=tz)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=tz)
    return start, end, (end.date() - start.date()).days


def in_range(ts: Column | str, bounds: tuple[dt.datetime, dt.datetime]) -> Column:
    """``start <= ts < end`` on the raw timestamp, so Parquet row groups can be skipped."""
    c = _col(ts)
    return (c >= F.lit(bounds[0])) & (c < F.lit(bounds[1]))
