"""Durations stored as ``H:MM[:SS]`` text, read and written without a clock.

Durations arrive as text such as ``02:35:59``.  Reading them as a time of day
breaks past 24 hours and raises under ANSI mode, so they are parsed with a
regular expression instead: one or more hour digits, minutes and seconds in
00-59.  Seconds are dropped, so ``02:35:59`` is 155 minutes and ``25:10:00`` is
1510.  Anything else, NULL included, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a duration: hours, minutes 00-59, optional seconds 00-59.
DURATION_PATTERN = r"^([0-9]+):([0-5][0-9])(:[0-5][0-9])?\z"

# Text accepted as a time of day: one or two hour digits up to 23, minutes and optional seconds 00-59.
TIME_PATTERN = r"^([0-9]|[01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9]))?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(col: Column | str) -> Column:
    """Whole minutes of a duration text column as BIGINT; NULL for malformed text."""
    c = _col(col)
    hours = F.regexp_extract(c, DURATION_PATTERN, 1).try_cast("long")
    mins = F.regexp_extract(c, DURATION_PATTERN, 2).try_cast("long")
    return F.when(c.rlike(DURATION_PATTERN), hours * 60 + mins).cast("long")


def format_hours_minutes(minutes: Column | str) -> Column:
    """Render minutes as ``H:M:00`` with unpadded parts: 605 gives ``10:5:00``; NULL stays NULL."""
    m = _col(minutes)
    return F.when(m.isNotNull(), F.format_string("%d:%d:00", F.floor(m / 60), m - F.floor(m / 60) * 60))


def format_hms(seconds: Column) -> Column:
    """Render whole seconds as ``HH:MM:SS``; each part has two digits, hours may pass 23."""
    sign = F.when(seconds < 0, F.lit("-")).otherwise(F.lit(""))
    s = F.abs(seconds).cast("long")
    text = F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60)
    return F.when(seconds.isNotNull(), F.concat(sign, text))


def time_of_day(col: Column | str) -> tuple[Column, Column, Column]:
    """Text as a time of day: a timestamp on 1 January 1970 in the session time zone, its hour and its minute.

    Hour and minute come from the text, not from the timestamp, as a local time
    may not exist on some date.  All are NULL for any other text, such as 25:10:00.
    """
    c = _col(col)
    part = lambda i: F.when(c.rlike(TIME_PATTERN), F.coalesce(F.regexp_extract(c, TIME_PATTERN, i).try_cast("int"), F.lit(0)))
    return F.make_timestamp(F.lit(1970), F.lit(1), F.lit(1), part(1), part(2), part(3)), part(1), part(2)
