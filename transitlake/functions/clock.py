"""Clock text such as ``08:05`` or ``26:14``.

A clock is valid when its text is exactly one or two ASCII digits, a colon and two ASCII digits
with minutes 00-59. Hours above 23 are valid: feeds do not wrap arrivals past midnight. Anything
else (spaces, ``08h05``, full-width digits) reads as NULL rather than failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex; [0-9] is ASCII only and \z refuses a trailing line break.
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-5][0-9])\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _valid(c) -> Column:
    """The text of a valid clock, else empty text."""
    return F.regexp_extract(_col(c), CLOCK_PATTERN, 0)


def clock_hour(c) -> Column:
    """Hour of a valid clock as int (may exceed 23), else NULL."""
    return F.substring_index(_valid(c), ":", 1).try_cast("int")


def clock_minute(c) -> Column:
    """Minute of a valid clock as int, else NULL."""
    return F.substring(_valid(c), -2, 2).try_cast("int")


def clock_minutes(c) -> Column:
    """Minutes since the start of the service day, ``hour * 60 + minute``, unwrapped.

    Minutes are below 60, so hour and minute can be had from this without reading the clock again.
    """
    return clock_hour(c) * 60 + clock_minute(c)


def format_clock(hour: Column, minute: Column) -> Column:
    """``HH:mm`` with both parts zero-padded; NULL when either part is NULL (never 'null')."""
    return F.when(
        hour.isNotNull() & minute.isNotNull(),
        F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), F.lpad(minute.cast("string"), 2, "0")),
    )


def normalize_clock(c) -> Column:
    """Zero-padded ``HH:mm`` for a valid clock inside the day (hour 0-23), else NULL."""
    h = clock_hour(c)
    return F.when(h < 24, format_clock(h, clock_minute(c)))


def wrap_clock(c, mode: str = "zero") -> Column:
    """Bring a clock past midnight back into the day.

    ``mode='zero'`` turns every hour above 23 into 00 and keeps the minutes (26:14 gives 00:14),
    which is how the batch job has always rendered arrivals. ``mode='modulo'`` gives the true
    clock (26:14 gives 02:14). The date is never advanced.
    """
    h = clock_hour(c)
    if mode == "zero":
        wrapped = F.when(h > 23, F.lit(0)).otherwise(h)
    elif mode == "modulo":
        wrapped = F.pmod(h, F.lit(24))
    else:
        raise ValueError(f"unknown wrap mode {mode!r}; use 'zero' or 'modulo'")
    return format_clock(wrapped, clock_minute(c))
