"""Service dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four digits, dash, two digits, dash, two digits; nothing before or after.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(c) -> Column:
    """Date text read strictly as ``yyyy-MM-dd`` on a real calendar day, else NULL.

    ``2023-1-5``, ``05/01/2023``, `` 2023-01-05``, ``2023-01-05 00:00:00`` and ``2023-02-30``
    all give NULL. An already typed date column passes through unchanged.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def calendar_parts(date: Column) -> dict[str, Column]:
    """Year, month, day of month and day of week (1 Sunday to 7 Saturday) of a date."""
    return {
        "Year": F.year(date),
        "Month": F.month(date),
        "DayOfMonth": F.dayofmonth(date),
        "DayOfWeek": F.dayofweek(date),
    }
