"""How routes and ridership develop: shifts in delay, subtotals, and figures restated later."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.names import MONTHLY_NAME, covered_month, covered_year
from transitlake.operators.joins import lookup_join
from transitlake.sources.tables import TripTables


def stretches(values: np.ndarray, min_days: int, penalty: float) -> list[int]:
    """Where to cut a series so that squared distances from the stretches' means cost least.

    Each stretch costs ``penalty`` and has ``min_days`` values at least. Returns the starts of the
    stretches. Of equally good cuts the one with fewest stretches wins, then the earliest first cut.
    """
    n, none = len(values), len(values) + 1
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    cost, count, first, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, none), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(min(min_days, n), n + 1):
        at = np.arange(0, max(end - min_days, 0) + 1)
        total = cost[at] + squares[end] - squares[at] - (sums[end] - sums[at]) ** 2 / (end - at) + penalty
        equal = at[total <= total.min() + 1e-9 * (1 + squares[-1])]
        cuts = np.where(count[equal] > 1, first[equal], np.where(equal > 0, equal, none))
        best = np.lexsort((cuts, count[equal]))[0]
        start[end], cost[end], count[end], first[end] = equal[best], total[equal[best]], count[equal[best]] + 1, cuts[best]
    starts, end = [], n
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def delay_change_points(repaired: DataFrame, min_days: int = 14, penalty: float = 200.0) -> DataFrame:
    """Each route's days cut into stretches of steady delay, with the change from one to the next.

    Trips are first averaged per route and day, so a task holds a route's days, never its trips.
    """
    daily = repaired.dropna(subset=["Route", "Date", "Delay"]).groupBy("Route", "Date").agg(F.avg("Delay").alias("delay"))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("Date", ignore_index=True)
        starts = stretches(days["delay"].to_numpy(float), min_days, penalty)
        parts = [days[a:b] for a, b in zip(starts, [*starts[1:], len(days)])]
        means = [part["delay"].mean() for part in parts]
        return pd.DataFrame({
            "Route": days["Route"][0], "from_date": [p["Date"].iloc[0] for p in parts], "to_date": [p["Date"].iloc[-1] for p in parts],
            "days": [len(p) for p in parts], "mean_delay": means, "change": [None, *(b - a for a, b in zip(means, means[1:]))],
        })

    return daily.groupBy("Route").applyInPandas(cut, "Route string, from_date date, to_date date, days int, mean_delay double, change double")


def ridership_cube(repaired: DataFrame) -> DataFrame:
    """Trips, days, routes and passengers by transport type, month and weekday, with every subtotal.

    Trips are summed per type, day and route before the subtotals, which are drawn from those sums.
    """
    by = ["TransportType", "month_start", "DayOfWeek"]
    sums = repaired.where("Date is not null").groupBy("TransportType", "Date", "Route").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("Passengers").alias("passengers")
    ).withColumns({"month_start": F.trunc("Date", "month"), "DayOfWeek": F.dayofweek("Date")})
    cube = sums.cube(*by).agg(
        *(F.grouping(c).cast("boolean").alias(name) for c, name in zip(by, ("all_types", "all_months", "all_weekdays"))),
        F.sum("trips").alias("trips"), F.countDistinct("Date").alias("days"), F.countDistinct("Route").alias("routes"), F.sum("passengers").alias("passengers"),
    )
    return cube.select(*by, "all_types", "all_months", "all_weekdays", "trips", "days", "routes", "passengers")


def restated_month_figures(tables: TripTables, days: int = 5) -> DataFrame:
    """Each covered month's figures per route in its first report and as they are now.

    The first report is drawn ``days`` days after the month's end and knows what had landed by then.
    A delivery that is current in both counts towards both in one pass.
    """
    year, month = covered_year("file_name"), covered_month("file_name", valid_only=True)
    files = tables.landed.where(F.col("file_name").rlike(MONTHLY_NAME)).withColumn("month_start", F.make_date(year, month, F.lit(1))).where("month_start is not null")
    drawn = F.date_add(F.add_months("month_start", 1), days).cast("timestamp_ntz")
    delivery = F.struct("landed_at", "delivery_id")
    chosen = files.groupBy("file_name", "month_start").agg(
        F.max(F.when(F.col("landed_at") < drawn, delivery)).getField("delivery_id").alias("first"), F.max(delivery).getField("delivery_id").alias("now")
    )
    used = chosen.select("month_start", "first", "now", F.explode(F.array_distinct(F.array("first", "now"))).alias("delivery_id")).where("delivery_id is not null")
    moments = ("first", "now")
    used = used.select("month_start", "delivery_id", *(F.coalesce(F.col(m) == F.col("delivery_id"), F.lit(False)).alias(f"in_{m}") for m in moments))
    lines = lookup_join(tables.trips.select("delivery_id", "Route", "Passengers", "Delay"), used, "delivery_id", small_rows=tables.n_deliveries)
    only = lambda column, m: F.when(F.col(f"in_{m}"), F.col(column))
    return lines.groupBy("month_start", "Route").agg(
        *(F.count_if(F.col(f"in_{m}")).alias(f"trips_{m}") for m in moments),
        *(F.sum(only("Passengers", m)).alias(f"passengers_{m}") for m in moments),
        *(F.avg(only("Delay", m)).alias(f"mean_delay_{m}") for m in moments),
    )
