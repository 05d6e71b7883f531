"""Column expressions shared by the operators. All are Spark built-ins, so they stay inside
whole-stage code generation."""

from transitlake.functions.calendar import calendar_parts, strict_date
from transitlake.functions.clock import (
    clock_hour,
    clock_minute,
    clock_minutes,
    format_clock,
    normalize_clock,
    wrap_clock,
)
from transitlake.functions.delay import DELAY_LABELS, delay_category
from transitlake.functions.names import covered_month, covered_year, feed_of

__all__ = [
    "DELAY_LABELS",
    "calendar_parts",
    "clock_hour",
    "clock_minute",
    "clock_minutes",
    "covered_month",
    "covered_year",
    "delay_category",
    "feed_of",
    "format_clock",
    "normalize_clock",
    "strict_date",
    "wrap_clock",
]
