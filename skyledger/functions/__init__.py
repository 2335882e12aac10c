"""Column expressions shared by the jobs: durations, local dates, text forms."""

from skyledger.functions.durations import duration_minutes, format_hours_minutes
from skyledger.functions.localtime import (
    local_date,
    local_day_range,
    local_month_range,
    local_month_start,
    minutes_between,
    parse_offset,
)
from skyledger.functions.text import canonical_fare, name_normal_form, normal_seat

__all__ = [
    "canonical_fare",
    "duration_minutes",
    "format_hours_minutes",
    "local_date",
    "local_day_range",
    "local_month_range",
    "local_month_start",
    "minutes_between",
    "name_normal_form",
    "normal_seat",
    "parse_offset",
]
