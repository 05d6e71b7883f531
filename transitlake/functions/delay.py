"""Delay classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five delay labels of the processed table, from on time to unknown.
NO_DELAY = "Pas de Retard"
SHORT_DELAY = "Retard Court"
MEDIUM_DELAY = "Retard Moyen"
LONG_DELAY = "Long Retard"
UNKNOWN_DELAY = "Unknown"
DELAY_LABELS = [NO_DELAY, SHORT_DELAY, MEDIUM_DELAY, LONG_DELAY, UNKNOWN_DELAY]


def delay_category(delay, bounds=(0, 10, 20)) -> Column:
    """Class of a delay in minutes, closed on the right.

    With the default bounds: up to 0 (early trips too) is on time, 1-10 short, 11-20 medium,
    above 20 long, and only a NULL delay is unknown. Never NULL.
    """
    d = F.col(delay) if isinstance(delay, str) else delay
    b0, b1, b2 = bounds
    return (
        F.when(d.isNull(), F.lit(UNKNOWN_DELAY))
        .when(d <= b0, F.lit(NO_DELAY))
        .when(d <= b1, F.lit(SHORT_DELAY))
        .when(d <= b2, F.lit(MEDIUM_DELAY))
        .otherwise(F.lit(LONG_DELAY))
    )
