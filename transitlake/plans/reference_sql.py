"""Reference answers in plain SQL (DuckDB dialect) for the report jobs.

Each constant states, as a query over the tables ``trip_records``, ``landed_files`` and
``ingest_log``, what the job of the same name returns. The tests run them with DuckDB over
small tables and compare with the Spark jobs. They are written for clarity, not speed.
"""


STRICT_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
CLOCK_OK = "regexp_full_match({c}, '[0-9]{{1,2}}:[0-5][0-9]')"
CLOCK_H = "CASE WHEN " + CLOCK_OK + " THEN CAST(split_part({c}, ':', 1) AS INT) END"
CLOCK_M = "CASE WHEN " + CLOCK_OK + " THEN CAST(split_part({c}, ':', 2) AS INT) END"


def _d(c: str) -> str:
    return STRICT_DATE.format(c=c)


def _h(c: str) -> str:
    return CLOCK_H.format(c=c)


def _m(c: str) -> str:
    return CLOCK_M.format(c=c)


def _clock(h: str, m: str) -> str:
    return f"CASE WHEN ({h}) IS NOT NULL AND ({m}) IS NOT NULL THEN lpad(CAST({h} AS VARCHAR), 2, '0') || ':' || lpad(CAST({m} AS VARCHAR), 2, '0') END"


def _category(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN 'Unknown' WHEN {c} <= 0 THEN 'Pas de Retard' "
        f"WHEN {c} <= 10 THEN 'Retard Court' WHEN {c} <= 20 THEN 'Retard Moyen' ELSE 'Long Retard' END"
    )


DURATION = f"(({_h('ArrivalTime')}) * 60 + ({_m('ArrivalTime')})) - (({_h('DepartureTime')}) * 60 + ({_m('DepartureTime')}))"

# Each file name's latest delivery and its lines, tagged with the file name.
CURRENT = """
latest AS (
  SELECT l.delivery_id, l.file_name FROM landed_files l
  WHERE NOT EXISTS (
    SELECT 1 FROM landed_files m
    WHERE m.file_name = l.file_name
      AND (m.landed_at > l.landed_at OR (m.landed_at = l.landed_at AND m.delivery_id > l.delivery_id)))
),
cur AS (
  SELECT t.*, latest.file_name AS source_file FROM trip_records t JOIN latest USING (delivery_id)
)"""

ALL_TAGGED = """
tagged AS (
  SELECT t.*, l.file_name AS source_file FROM trip_records t JOIN landed_files l USING (delivery_id)
)"""


def _enriched(src: str) -> str:
    """Enrichment of the lines in ``src`` with PeakHour against each delivery's mean."""
    return f"""
means AS (SELECT delivery_id, avg(Passengers) AS mp FROM {src} GROUP BY delivery_id),
enriched AS (
  SELECT {_d('Date')} AS Date, TransportType, Route,
         CASE WHEN {_h('DepartureTime')} < 24 THEN {_clock(_h('DepartureTime'), _m('DepartureTime'))} END AS DepartureTime,
         {_clock(f"CASE WHEN {_h('ArrivalTime')} > 23 THEN 0 ELSE {_h('ArrivalTime')} END", _m('ArrivalTime'))} AS ArrivalTime,
         Passengers, DepartureStation, ArrivalStation, Delay,
         CAST({DURATION} AS INT) AS Duration_min,
         CAST(year({_d('Date')}) AS INT) AS Year, CAST(month({_d('Date')}) AS INT) AS Month,
         CAST(day({_d('Date')}) AS INT) AS DayOfMonth, CAST(dayofweek({_d('Date')}) + 1 AS INT) AS DayOfWeek,
         {_category('Delay')} AS DelayCategory,
         CASE WHEN Passengers > means.mp THEN 'Peak' ELSE 'Off-Peak' END AS PeakHour,
         source_file, delivery_id
  FROM {src} JOIN means USING (delivery_id)
)"""


ENRICHED_17 = """Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers, DepartureStation,
ArrivalStation, Delay, Duration_min, Year, Month, DayOfMonth, DayOfWeek, DelayCategory, PeakHour, source_file"""

ROUTE_ANALYSIS = f"""WITH {CURRENT}
SELECT Route, CAST(trunc(avg(Delay)) AS INT) AS MeanDelay, CAST(trunc(avg(Passengers)) AS INT) AS MeanPassengers,
       CAST(count(*) AS INT) AS TotalTrips
FROM cur GROUP BY Route"""

ROUTE_ANALYSIS_BY_MONTH = f"""WITH {CURRENT}, d AS (SELECT *, {_d('Date')} AS pd FROM cur)
SELECT Route, CAST(year(pd) AS INT) AS Year, CAST(month(pd) AS INT) AS Month,
       CAST(trunc(avg(Delay)) AS INT) AS MeanDelay, CAST(trunc(avg(Passengers)) AS INT) AS MeanPassengers,
       CAST(count(*) AS INT) AS TotalTrips
FROM d WHERE pd IS NOT NULL GROUP BY Route, year(pd), month(pd)"""

DELAY_CATEGORY_COUNTS = f"""WITH {CURRENT}
SELECT {_category('Delay')} AS DelayCategory, count(*) AS Count FROM cur GROUP BY 1"""

AVG_PASSENGERS_BY_TYPE = f"""WITH {CURRENT}
SELECT TransportType, CAST(round(avg(Passengers)) AS DOUBLE) AS AvgPassengers FROM cur GROUP BY TransportType"""

ENRICHED_CURRENT = f"""WITH {CURRENT}, {_enriched('cur')}
SELECT {ENRICHED_17}, delivery_id FROM enriched"""

TRIPS_ON_DATE = f"""WITH {CURRENT}, {_enriched('cur')}
SELECT {ENRICHED_17} FROM enriched WHERE Date = DATE '2023-01-01'"""

SQL_VIEW = f"""WITH {CURRENT}, {_enriched('cur')}
SELECT {ENRICHED_17} FROM enriched"""

ENRICH_TRIPS = f"""WITH {ALL_TAGGED}, {_enriched('tagged')}
SELECT {ENRICHED_17}, delivery_id FROM enriched"""

DELAY_CATEGORY_BY_ROUTE = f"""WITH {CURRENT}, c AS (
  SELECT Route, {_category('Delay')} AS DelayCategory, count(*) AS n_trips FROM cur GROUP BY 1, 2)
SELECT Route, DelayCategory, n_trips, n_trips / sum(n_trips) OVER (PARTITION BY Route) AS share FROM c"""

WEEKDAY_DELAY_PROFILE = f"""WITH {CURRENT}, c AS (
  SELECT CAST(dayofweek({_d('Date')}) + 1 AS INT) AS DayOfWeek, {_category('Delay')} AS DelayCategory, count(*) AS n_trips
  FROM cur WHERE {_d('Date')} IS NOT NULL GROUP BY 1, 2)
SELECT DayOfWeek, DelayCategory, n_trips, n_trips / sum(n_trips) OVER (PARTITION BY DayOfWeek) AS share FROM c"""

DAILY_RIDERSHIP_BY_TYPE = f"""WITH {CURRENT}, d AS (SELECT *, {_d('Date')} AS pd FROM cur)
SELECT pd AS Date, TransportType, CAST(dayofweek(pd) + 1 AS INT) AS day_of_week, count(*) AS trips,
       CAST(sum(Passengers) AS BIGINT) AS passengers
FROM d WHERE pd IS NOT NULL GROUP BY pd, TransportType"""

ORIGIN_DESTINATION_COUNTS = f"""WITH {CURRENT}
SELECT DepartureStation, ArrivalStation, count(*) AS trips, CAST(sum(Passengers) AS BIGINT) AS passengers,
       avg(Delay) AS mean_delay
FROM cur GROUP BY DepartureStation, ArrivalStation"""

ROUTE_MONTHLY_DELAY_TREND = f"""WITH {CURRENT}, d AS (SELECT *, {_d('Date')} AS pd FROM cur),
m AS (SELECT Route, CAST(year(pd) AS INT) AS Year, CAST(month(pd) AS INT) AS Month, count(*) AS trips,
             avg(Delay) AS mean_delay FROM d WHERE pd IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.Route, a.Year, a.Month, a.trips, a.mean_delay, b.mean_delay AS prev_mean_delay,
       a.mean_delay - b.mean_delay AS change
FROM m a LEFT JOIN m b ON a.Route IS NOT DISTINCT FROM b.Route
  AND b.Year * 12 + b.Month + 1 = a.Year * 12 + a.Month"""

TOP_ROUTES_PER_MONTH = f"""WITH {CURRENT}, d AS (SELECT *, {_d('Date')} AS pd FROM cur),
m AS (SELECT CAST(year(pd) AS INT) AS Year, CAST(month(pd) AS INT) AS Month, Route,
             CAST(sum(Passengers) AS BIGINT) AS passengers, count(*) AS trips
      FROM d WHERE pd IS NOT NULL AND Route IS NOT NULL GROUP BY 1, 2, 3 HAVING sum(Passengers) IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY Year, Month ORDER BY passengers DESC) AS INT) AS rank FROM m)
SELECT Year, Month, rank, Route, passengers, trips FROM r WHERE rank <= 3"""

TOP_ROUTES_BY_MEAN_DELAY = f"""WITH {CURRENT},
m AS (SELECT Route, avg(Delay) AS mean_delay, count(*) AS trips FROM cur WHERE Route IS NOT NULL
      GROUP BY Route HAVING avg(Delay) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY mean_delay DESC, Route ASC) AS INT) AS rank, Route, mean_delay, trips
FROM m ORDER BY mean_delay DESC, Route ASC LIMIT 10"""

BUSIEST_DEPARTURE_STATIONS = f"""WITH {CURRENT},
m AS (SELECT DepartureStation,
             CAST(coalesce(sum(CASE WHEN Passengers BETWEEN 1 AND 100 THEN Passengers END), 0) AS BIGINT) AS passengers,
             count(*) AS trips FROM cur WHERE DepartureStation IS NOT NULL GROUP BY DepartureStation)
SELECT CAST(row_number() OVER (ORDER BY passengers DESC, DepartureStation ASC) AS INT) AS rank, DepartureStation,
       passengers, trips
FROM m ORDER BY passengers DESC, DepartureStation ASC LIMIT 20"""

OVERNIGHT_ARRIVALS = f"""WITH {CURRENT}
SELECT source_file, Route, DepartureTime, ArrivalTime,
       {_clock('0', _m('ArrivalTime'))} AS arrival_zero,
       {_clock(f"({_h('ArrivalTime')}) % 24", _m('ArrivalTime'))} AS arrival_modulo,
       CAST({DURATION} AS INT) AS duration_min
FROM cur WHERE {_h('ArrivalTime')} >= 24"""

NIGHT_BUS_DEPARTURES = f"""WITH {CURRENT}, h AS (SELECT *, {_h('DepartureTime')} AS dh FROM cur)
SELECT Route, TransportType, count(*) FILTER (WHERE dh BETWEEN 0 AND 4) AS night_trips, count(*) AS all_trips,
       count(*) FILTER (WHERE dh BETWEEN 0 AND 4) / count(*) AS share
FROM h WHERE dh IS NOT NULL GROUP BY Route, TransportType HAVING count(*) FILTER (WHERE dh BETWEEN 0 AND 4) > 0"""

SHORT_TURNAROUNDS = f"""WITH {CURRENT}, x AS (
  SELECT source_file, Route, TransportType, DepartureTime, ArrivalTime, Delay, CAST({DURATION} AS INT) AS duration_min FROM cur)
SELECT *, duration_min - Delay AS ride_min FROM x WHERE duration_min - Delay <= 5"""

WEATHER_DISRUPTION_DAYS = f"""WITH {CURRENT}, d AS (SELECT *, {_d('Date')} AS pd FROM cur)
SELECT split_part(source_file, '/', 1) AS feed, pd AS Date, count(*) AS trips, avg(Delay) AS mean_delay
FROM d WHERE pd IS NOT NULL AND Delay IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 20 AND avg(Delay) >= 20"""

HOURLY_DEPARTURE_PROFILE = f"""WITH {CURRENT}, means AS (SELECT delivery_id, avg(Passengers) AS mp FROM cur GROUP BY 1),
h AS (SELECT cur.*, {_h('DepartureTime')} AS hour, CASE WHEN Passengers > means.mp THEN 1 ELSE 0 END AS peak
      FROM cur JOIN means USING (delivery_id))
SELECT hour, TransportType, count(*) AS trips, avg(Passengers) AS mean_passengers, avg(Delay) AS mean_delay,
       CAST(sum(peak) AS BIGINT) AS peak_trips
FROM h WHERE hour BETWEEN 0 AND 23 GROUP BY hour, TransportType"""

LATE_ROWS_BY_FILE = f"""WITH {CURRENT}, d AS (
  SELECT *, {_d('Date')} AS pd,
         make_date(CAST(regexp_extract(source_file, 'rawTransportDataOf_([0-9]{{2}})_([0-9]{{4}})\\.csv$', 2) AS INT),
                   CAST(regexp_extract(source_file, 'rawTransportDataOf_([0-9]{{2}})_([0-9]{{4}})\\.csv$', 1) AS INT), 1) AS ms
  FROM cur)
SELECT source_file, count(*) AS n_rows, count(*) FILTER (WHERE pd < ms) AS n_before,
       count(*) FILTER (WHERE pd >= ms + INTERVAL 1 MONTH) AS n_after, count(*) FILTER (WHERE pd IS NULL) AS n_unparsed,
       min(pd) AS earliest_date
FROM d GROUP BY source_file"""

FEED_MONTH_COVERAGE = f"""WITH {CURRENT}, files AS (
  SELECT file_name,
         make_date(CAST(regexp_extract(file_name, 'rawTransportDataOf_([0-9]{{2}})_([0-9]{{4}})\\.csv$', 2) AS INT),
                   CAST(regexp_extract(file_name, 'rawTransportDataOf_([0-9]{{2}})_([0-9]{{4}})\\.csv$', 1) AS INT), 1) AS month_start
  FROM latest WHERE regexp_matches(file_name, 'rawTransportDataOf_(0[1-9]|1[0-2])_[0-9]{{4}}\\.csv$')),
days AS (SELECT file_name, month_start, CAST(unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY)) AS DATE) AS day FROM files),
present AS (SELECT DISTINCT source_file AS file_name, {_d('Date')} AS day FROM cur)
SELECT days.file_name, split_part(days.file_name, '/', 1) AS feed, month_start, CAST(count(*) AS INT) AS days_in_month,
       CAST(count(present.day) AS INT) AS days_present, CAST(count(*) - count(present.day) AS INT) AS days_missing,
       min(CASE WHEN present.day IS NULL THEN days.day END) AS first_missing
FROM days LEFT JOIN present ON days.file_name = present.file_name AND days.day = present.day
GROUP BY days.file_name, month_start"""


def _nearest_rank(src: str, keys: str, value: str, targets: dict[str, int]) -> str:
    cols = ", ".join(
        f"min(CASE WHEN rn = (({p} * n + 99) // 100) THEN v END) AS {name}" for name, p in targets.items()
    )
    return f"""(SELECT {keys}, max(n) AS n, {cols} FROM (
  SELECT {keys}, {value} AS v, row_number() OVER (PARTITION BY {keys} ORDER BY {value}) AS rn,
         count(*) OVER (PARTITION BY {keys}) AS n
  FROM {src}) GROUP BY {keys})"""


ROUTE_DELAY_PERCENTILES_EXACT = f"""WITH {CURRENT}, v AS (SELECT * FROM cur WHERE Route IS NOT NULL AND Delay IS NOT NULL)
SELECT Route, n, p50, p90, p99 FROM {_nearest_rank('v', 'Route', 'Delay', {'p50': 50, 'p90': 90, 'p99': 99})}"""

DURATION_STATS_BY_TYPE = f"""WITH {CURRENT}, v AS (SELECT *, CAST({DURATION} AS INT) AS dur FROM cur),
w AS (SELECT * FROM v WHERE dur IS NOT NULL),
b AS (SELECT TransportType, count(*) AS n, min(dur) AS min_duration, max(dur) AS max_duration, avg(dur) AS mean_duration,
             count(*) FILTER (WHERE dur < 0) AS n_negative FROM w GROUP BY TransportType),
m AS {_nearest_rank('w', 'TransportType', 'dur', {'median_duration': 50})}
SELECT b.TransportType, b.n, min_duration, max_duration, mean_duration, median_duration, n_negative
FROM b JOIN m ON b.TransportType IS NOT DISTINCT FROM m.TransportType"""

OD_TRAVEL_TIME_PROFILE = f"""WITH {CURRENT}, v AS (SELECT *, CAST({DURATION} AS INT) AS dur FROM cur),
w AS (SELECT * FROM v WHERE dur IS NOT NULL),
b AS (SELECT DepartureStation, ArrivalStation, count(*) AS n, min(dur) AS min_duration, max(dur) AS max_duration,
             avg(dur) AS mean_duration, count(*) FILTER (WHERE dur < 0) AS n_negative
      FROM w GROUP BY DepartureStation, ArrivalStation),
m AS {_nearest_rank('w', 'DepartureStation, ArrivalStation', 'dur', {'median_duration': 50})}
SELECT b.DepartureStation, b.ArrivalStation, b.n, min_duration, max_duration, median_duration, mean_duration, n_negative
FROM b JOIN m ON b.DepartureStation IS NOT DISTINCT FROM m.DepartureStation
  AND b.ArrivalStation IS NOT DISTINCT FROM m.ArrivalStation"""

FEED_QUALITY_REPORT = f"""WITH {CURRENT}, d AS (
  SELECT DISTINCT delivery_id, Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers, DepartureStation,
         ArrivalStation, Delay, source_file FROM cur),
per_feed_distinct AS (SELECT split_part(source_file, '/', 1) AS feed, count(*) AS nd FROM d GROUP BY 1)
SELECT split_part(source_file, '/', 1) AS feed, count(*) AS n_rows,
       count(*) FILTER (WHERE {_d('Date')} IS NULL) AS bad_date,
       count(*) FILTER (WHERE {_h('DepartureTime')} IS NULL OR {_h('ArrivalTime')} IS NULL) AS bad_clock,
       count(*) FILTER (WHERE Passengers IS NULL OR Passengers NOT BETWEEN 1 AND 100) AS bad_passengers,
       count(*) FILTER (WHERE Delay IS NULL) AS null_delay,
       count(*) - min(per_feed_distinct.nd) AS repeated
FROM cur JOIN per_feed_distinct ON split_part(source_file, '/', 1) = per_feed_distinct.feed
GROUP BY 1"""

DEDUPE_TRIP_LINES = """SELECT delivery_id, Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers, DepartureStation,
       ArrivalStation, Delay, count(*) AS n_copies
FROM trip_records GROUP BY ALL"""

QUARANTINE_BAD_ROWS = f"""WITH {ALL_TAGGED}, c AS (
  SELECT delivery_id, source_file, Date, DepartureTime, ArrivalTime,
         list_filter([CASE WHEN {_d('Date')} IS NULL THEN 'bad_date' END,
                      CASE WHEN {_h('DepartureTime')} IS NULL OR {_h('DepartureTime')} > 23 THEN 'bad_departure' END,
                      CASE WHEN {_h('ArrivalTime')} IS NULL THEN 'bad_arrival' END], lambda x: x IS NOT NULL) AS reasons
  FROM tagged)
SELECT * FROM c WHERE len(reasons) > 0"""

PEAK_SHARE_BY_FILE = f"""WITH {ALL_TAGGED}, m AS (SELECT delivery_id, avg(Passengers) AS mp FROM tagged GROUP BY 1)
SELECT delivery_id, source_file, m.mp AS mean_passengers, count(*) AS n_rows,
       count(*) FILTER (WHERE Passengers > m.mp) AS n_peak, count(*) FILTER (WHERE Passengers IS NULL) AS n_null
FROM tagged JOIN m USING (delivery_id) GROUP BY delivery_id, source_file, m.mp"""

MEAN_PASSENGERS = "SELECT avg(Passengers) AS mean_passengers FROM trip_records"

PEAK_FLAG = """SELECT delivery_id, Passengers,
       CASE WHEN Passengers > (SELECT avg(Passengers) FROM trip_records) THEN 'Peak' ELSE 'Off-Peak' END AS PeakHour
FROM trip_records"""

PEAK_FLAG_PER_FILE = f"""WITH {ALL_TAGGED}, m AS (SELECT delivery_id, avg(Passengers) AS mp FROM tagged GROUP BY 1)
SELECT delivery_id, source_file, Passengers, CASE WHEN Passengers > m.mp THEN 'Peak' ELSE 'Off-Peak' END AS PeakHour
FROM tagged JOIN m USING (delivery_id)"""

CLOCK_PARTS = f"""SELECT delivery_id, DepartureTime, ArrivalTime, {_h('DepartureTime')} AS dep_hour,
       {_m('DepartureTime')} AS dep_minute, {_h('ArrivalTime')} AS arr_hour, {_m('ArrivalTime')} AS arr_minute
FROM trip_records"""

NORMALIZE_CLOCK = f"""SELECT delivery_id, DepartureTime,
       CASE WHEN {_h('DepartureTime')} < 24 THEN {_clock(_h('DepartureTime'), _m('DepartureTime'))} END AS DepartureTime_clean
FROM trip_records"""

TRIP_DURATION = f"""SELECT delivery_id, DepartureTime, ArrivalTime, CAST({DURATION} AS INT) AS duration_min FROM trip_records"""

WRAP_ARRIVAL = f"""SELECT delivery_id, ArrivalTime,
       {_clock(f"CASE WHEN {_h('ArrivalTime')} > 23 THEN 0 ELSE {_h('ArrivalTime')} END", _m('ArrivalTime'))} AS ArrivalTime_wrapped
FROM trip_records"""

CALENDAR_PARTS = f"""WITH d AS (SELECT delivery_id, Date, {_d('Date')} AS Date_parsed FROM trip_records)
SELECT delivery_id, Date, Date_parsed, CAST(year(Date_parsed) AS INT) AS Year, CAST(month(Date_parsed) AS INT) AS Month,
       CAST(day(Date_parsed) AS INT) AS DayOfMonth, CAST(dayofweek(Date_parsed) + 1 AS INT) AS DayOfWeek
FROM d"""

DELAY_CATEGORY = f"""SELECT delivery_id, Delay, {_category('Delay')} AS DelayCategory FROM trip_records"""

LATEST_DELIVERY_PER_FILE = """SELECT file_name, arg_max(delivery_id, (landed_at, delivery_id)) AS delivery_id,
       max(landed_at) AS landed_at, count(*) AS n_deliveries,
       CASE WHEN regexp_matches(file_name, 'rawTransportDataOf_[0-9]{2}_[0-9]{4}\\.csv$')
            THEN CAST(regexp_extract(file_name, 'rawTransportDataOf_([0-9]{2})_[0-9]{4}\\.csv$', 1) AS INT) END AS month_covered
FROM landed_files GROUP BY file_name"""

PENDING_DELIVERIES = """WITH last AS (
  SELECT delivery_id, arg_max(stage, (logged_at, log_id)) AS last_stage FROM ingest_log GROUP BY delivery_id),
latest AS (SELECT file_name, arg_max(delivery_id, (landed_at, delivery_id)) AS latest_id FROM landed_files GROUP BY file_name)
SELECT l.delivery_id, l.file_name, l.landed_at, last.last_stage, latest.latest_id <> l.delivery_id AS superseded
FROM landed_files l LEFT JOIN last USING (delivery_id) JOIN latest USING (file_name)
WHERE l.delivery_id NOT IN (SELECT delivery_id FROM ingest_log WHERE stage = 'archived')"""

DELIVERY_ROW_COUNT_CHECK = """WITH c AS (SELECT delivery_id, count(*) AS n FROM trip_records GROUP BY 1)
SELECT l.delivery_id, l.file_name, l.declared_rows, coalesce(c.n, 0) AS actual_rows,
       CASE WHEN l.declared_rows IS NULL THEN 'missing_declaration'
            WHEN l.declared_rows <> coalesce(c.n, 0) THEN 'mismatch'
            WHEN l.declared_rows = 0 THEN 'empty' ELSE 'ok' END AS status
FROM landed_files l LEFT JOIN c USING (delivery_id)"""

DELIVERY_LATENESS = """WITH f AS (
  SELECT *, make_date(CAST(regexp_extract(file_name, 'rawTransportDataOf_([0-9]{2})_([0-9]{4})\\.csv$', 2) AS INT),
                      CAST(regexp_extract(file_name, 'rawTransportDataOf_([0-9]{2})_([0-9]{4})\\.csv$', 1) AS INT), 1)
            + INTERVAL 1 MONTH AS me
  FROM landed_files WHERE regexp_matches(file_name, 'rawTransportDataOf_[0-9]{2}_[0-9]{4}\\.csv$'))
SELECT delivery_id, split_part(file_name, '/', 1) AS feed, file_name, CAST(me AS TIMESTAMP) AS month_end,
       (epoch_us(landed_at) - epoch_us(CAST(me AS TIMESTAMP))) / 3600000000.0 AS hours_late,
       row_number() OVER (PARTITION BY file_name ORDER BY landed_at, delivery_id) > 1 AS is_redelivery
FROM f"""

RUN_HISTORY = """WITH d AS (
  SELECT run_id, delivery_id, bool_or(stage = 'started') AS s, bool_or(stage = 'written') AS w,
         bool_or(stage = 'archived') AS a, bool_or(stage = 'failed') AS f FROM ingest_log GROUP BY 1, 2),
c AS (SELECT run_id, count(*) FILTER (WHERE s) AS n_started, count(*) FILTER (WHERE w) AS n_written,
             count(*) FILTER (WHERE a) AS n_archived, count(*) FILTER (WHERE f) AS n_failed,
             count(*) FILTER (WHERE w AND NOT a) AS stopped FROM d GROUP BY 1),
t AS (SELECT run_id, min(logged_at) AS first_at, max(logged_at) AS last_at FROM ingest_log GROUP BY 1)
SELECT * FROM c JOIN t USING (run_id)"""

REDELIVERY_CHANGES = """WITH p AS (
  SELECT delivery_id, lag(delivery_id) OVER (PARTITION BY file_name ORDER BY landed_at, delivery_id) AS previous_delivery_id
  FROM landed_files),
pairs AS (SELECT * FROM p WHERE previous_delivery_id IS NOT NULL),
c AS (SELECT delivery_id, Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers, DepartureStation,
             ArrivalStation, Delay, count(*) AS n FROM trip_records GROUP BY ALL),
a AS (SELECT pairs.delivery_id, pairs.previous_delivery_id, c.* EXCLUDE (delivery_id, n), c.n AS n_after
      FROM pairs JOIN c USING (delivery_id)),
b AS (SELECT pairs.delivery_id, pairs.previous_delivery_id, c.* EXCLUDE (delivery_id, n), c.n AS n_before
      FROM pairs JOIN c ON c.delivery_id = pairs.previous_delivery_id),
j AS (SELECT coalesce(a.delivery_id, b.delivery_id) AS delivery_id,
             coalesce(a.previous_delivery_id, b.previous_delivery_id) AS previous_delivery_id,
             coalesce(a.Date, b.Date) AS Date, coalesce(a.TransportType, b.TransportType) AS TransportType,
             coalesce(a.Route, b.Route) AS Route, coalesce(a.DepartureTime, b.DepartureTime) AS DepartureTime,
             coalesce(a.ArrivalTime, b.ArrivalTime) AS ArrivalTime, coalesce(a.Passengers, b.Passengers) AS Passengers,
             coalesce(a.DepartureStation, b.DepartureStation) AS DepartureStation,
             coalesce(a.ArrivalStation, b.ArrivalStation) AS ArrivalStation, coalesce(a.Delay, b.Delay) AS Delay,
             coalesce(b.n_before, 0) AS n_before, coalesce(a.n_after, 0) AS n_after
      FROM a FULL OUTER JOIN b ON a.delivery_id = b.delivery_id
        AND a.Date IS NOT DISTINCT FROM b.Date AND a.TransportType IS NOT DISTINCT FROM b.TransportType
        AND a.Route IS NOT DISTINCT FROM b.Route AND a.DepartureTime IS NOT DISTINCT FROM b.DepartureTime
        AND a.ArrivalTime IS NOT DISTINCT FROM b.ArrivalTime AND a.Passengers IS NOT DISTINCT FROM b.Passengers
        AND a.DepartureStation IS NOT DISTINCT FROM b.DepartureStation
        AND a.ArrivalStation IS NOT DISTINCT FROM b.ArrivalStation AND a.Delay IS NOT DISTINCT FROM b.Delay)
SELECT * FROM j WHERE n_before <> n_after"""

CORRECTION_PAIRS = """WITH pairs AS (
  SELECT * FROM (SELECT delivery_id, lag(delivery_id) OVER (PARTITION BY file_name ORDER BY landed_at, delivery_id) AS previous_delivery_id
                 FROM landed_files) WHERE previous_delivery_id IS NOT NULL),
o AS (SELECT DISTINCT p.delivery_id, p.previous_delivery_id, t.* EXCLUDE (delivery_id)
      FROM pairs p JOIN trip_records t ON t.delivery_id = p.previous_delivery_id),
n AS (SELECT DISTINCT p.delivery_id, p.previous_delivery_id, t.* EXCLUDE (delivery_id) FROM pairs p JOIN trip_records t USING (delivery_id)),
o1 AS (SELECT *, row_number() OVER (PARTITION BY delivery_id, Date, TransportType, Route, DepartureTime, DepartureStation, ArrivalStation
         ORDER BY Delay NULLS FIRST, Passengers NULLS FIRST, ArrivalTime NULLS FIRST) AS k FROM (SELECT * FROM o EXCEPT SELECT * FROM n)),
n1 AS (SELECT *, row_number() OVER (PARTITION BY delivery_id, Date, TransportType, Route, DepartureTime, DepartureStation, ArrivalStation
         ORDER BY Delay NULLS FIRST, Passengers NULLS FIRST, ArrivalTime NULLS FIRST) AS k FROM (SELECT * FROM n EXCEPT SELECT * FROM o))
SELECT coalesce(o1.delivery_id, n1.delivery_id) AS delivery_id, coalesce(o1.previous_delivery_id, n1.previous_delivery_id) AS previous_delivery_id,
       CASE WHEN n1.k IS NULL THEN 'removed' WHEN o1.k IS NULL THEN 'added' ELSE 'corrected' END AS status,
       coalesce(o1.Date, n1.Date) AS Date, coalesce(o1.TransportType, n1.TransportType) AS TransportType, coalesce(o1.Route, n1.Route) AS Route,
       coalesce(o1.DepartureTime, n1.DepartureTime) AS DepartureTime, coalesce(o1.DepartureStation, n1.DepartureStation) AS DepartureStation,
       coalesce(o1.ArrivalStation, n1.ArrivalStation) AS ArrivalStation, o1.ArrivalTime AS old_ArrivalTime, n1.ArrivalTime AS new_ArrivalTime,
       o1.Passengers AS old_Passengers, n1.Passengers AS new_Passengers, o1.Delay AS old_Delay, n1.Delay AS new_Delay
FROM o1 FULL JOIN n1 ON o1.delivery_id = n1.delivery_id AND o1.k = n1.k AND o1.Date IS NOT DISTINCT FROM n1.Date
  AND o1.TransportType IS NOT DISTINCT FROM n1.TransportType AND o1.Route IS NOT DISTINCT FROM n1.Route
  AND o1.DepartureTime IS NOT DISTINCT FROM n1.DepartureTime AND o1.DepartureStation IS NOT DISTINCT FROM n1.DepartureStation
  AND o1.ArrivalStation IS NOT DISTINCT FROM n1.ArrivalStation"""

UNARCHIVED_IN_TIME = """WITH d AS (SELECT *, landed_at + INTERVAL 24 HOUR AS due_at FROM landed_files),
seen AS (SELECT greatest((SELECT max(landed_at) FROM landed_files), (SELECT max(logged_at) FROM ingest_log)) AS latest),
r AS (SELECT d.delivery_id, bool_or(stage = 'archived') AS archived, last(stage ORDER BY logged_at, log_id) AS last_stage
      FROM d JOIN ingest_log l ON l.delivery_id = d.delivery_id AND l.logged_at <= d.due_at GROUP BY ALL)
SELECT d.delivery_id, file_name, landed_at, due_at, last_stage FROM d CROSS JOIN seen LEFT JOIN r USING (delivery_id)
WHERE due_at < latest AND NOT coalesce(archived, false)"""

RESTATED_MONTH_FIGURES = r"""WITH f AS (
  SELECT *, make_date(regexp_extract(file_name, '_(\d{4})\.csv$', 1)::INT, regexp_extract(file_name, '_(\d{2})_\d{4}\.csv$', 1)::INT, 1) AS month_start
  FROM landed_files WHERE regexp_matches(file_name, 'rawTransportDataOf_(0[1-9]|1[0-2])_[0-9]{4}\.csv$')),
a AS (SELECT * FROM f WHERE landed_at < month_start + INTERVAL 1 MONTH + INTERVAL 5 DAY
      QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) = 1),
b AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) = 1),
ga AS (SELECT month_start, Route, count(*) AS n, sum(Passengers) AS p, avg(Delay) AS d FROM a JOIN trip_records USING (delivery_id) GROUP BY ALL),
gb AS (SELECT month_start, Route, count(*) AS n, sum(Passengers) AS p, avg(Delay) AS d FROM b JOIN trip_records USING (delivery_id) GROUP BY ALL)
SELECT coalesce(ga.month_start, gb.month_start) AS month_start, coalesce(ga.Route, gb.Route) AS Route,
       coalesce(ga.n, 0) AS trips_first, coalesce(gb.n, 0) AS trips_now, ga.p AS passengers_first, gb.p AS passengers_now,
       ga.d AS mean_delay_first, gb.d AS mean_delay_now
FROM ga FULL JOIN gb ON ga.month_start = gb.month_start AND ga.Route IS NOT DISTINCT FROM gb.Route"""

PUBLISH_CHECKED_FILES = """WITH b AS (
  SELECT delivery_id, count(*) AS n, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(Date AS DATE) IS NOT NULL, false)
    OR NOT coalesce(regexp_full_match(DepartureTime, '([01]?[0-9]|2[0-3]):[0-5][0-9]'), false)
    OR NOT coalesce(regexp_full_match(ArrivalTime, '[0-9]{1,2}:[0-5][0-9]'), false)) AS bad FROM trip_records GROUP BY ALL),
c AS (SELECT delivery_id, file_name, landed_at, coalesce(n, 0) AS n_rows, coalesce(bad, 0) AS n_bad,
        list_filter([CASE WHEN coalesce(n, 0) = 0 AND declared_rows IS DISTINCT FROM 0 THEN 'no_rows' END,
                     CASE WHEN declared_rows <> coalesce(n, 0) THEN 'row_count' END, CASE WHEN 100 * bad > 5 * n THEN 'bad_rows' END], lambda x: x IS NOT NULL) AS reasons
      FROM landed_files LEFT JOIN b USING (delivery_id)),
g AS (SELECT delivery_id FROM c WHERE len(reasons) = 0 QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) = 1)
SELECT c.delivery_id, file_name, n_rows, n_bad, reasons, g.delivery_id IS NOT NULL AS published FROM c LEFT JOIN g USING (delivery_id)"""

_EDGE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

LABEL_VARIANTS = f"""WITH u AS (
  SELECT 'TransportType' AS column_name, TransportType AS raw FROM trip_records
  UNION ALL SELECT 'Route', Route FROM trip_records
  UNION ALL SELECT 'DepartureStation', DepartureStation FROM trip_records
  UNION ALL SELECT 'ArrivalStation', ArrivalStation FROM trip_records),
r AS (SELECT column_name, raw, count(*) AS n FROM u WHERE raw IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, lower(regexp_replace(raw, '^{_EDGE}+|{_EDGE}+$', '', 'g')) AS canonical FROM r)
SELECT column_name, canonical, list_sort(list(raw)) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM c GROUP BY 1, 2 HAVING count(*) >= 2"""

# The processed zone after every delivery has replaced its file's output: enriched current rows.
UPSERT_PROCESSED_BY_FILE = ENRICHED_CURRENT

REPROCESS_MONTH = f"""WITH {CURRENT}, {_enriched('cur')}
SELECT {ENRICHED_17}, delivery_id FROM enriched
WHERE regexp_matches(source_file, 'rawTransportDataOf_01_2023\\.csv$')"""

INCREMENTAL_ROUTE_REPORT = ROUTE_ANALYSIS


CSV_SINK_INDEXED = f"""WITH {CURRENT}, {_enriched('cur')}
SELECT source_file,
       row_number() OVER (PARTITION BY source_file ORDER BY Date NULLS FIRST, DepartureTime NULLS FIRST,
         ArrivalTime NULLS FIRST, Route NULLS FIRST, TransportType NULLS FIRST, Passengers NULLS FIRST,
         DepartureStation NULLS FIRST, ArrivalStation NULLS FIRST, Delay NULLS FIRST) - 1 AS row_index,
       Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers, DepartureStation, ArrivalStation, Delay,
       Duration_min, Year, Month, DayOfMonth, DayOfWeek, DelayCategory, PeakHour
FROM enriched"""

CSV_SINK_MONTHLY = f"""SELECT strftime({_d('Date')}, '%m_%Y') AS period, {_d('Date')} AS Date, TransportType, Route,
       DepartureTime, ArrivalTime, Passengers, DepartureStation, ArrivalStation, Delay
FROM trip_records"""

CSV_SINK_PER_FILE = SQL_VIEW
PROCESSED_SCAN = SQL_VIEW

_EDGES = """edges AS (SELECT DISTINCT DepartureStation AS src, ArrivalStation AS dst FROM trip_records
               WHERE DepartureStation IS NOT NULL AND ArrivalStation IS NOT NULL),
nodes AS (SELECT DISTINCT s AS station FROM (SELECT DepartureStation AS s FROM trip_records
          UNION ALL SELECT ArrivalStation FROM trip_records) WHERE s IS NOT NULL)"""

STATION_NETWORK_COMPONENTS = f"""WITH RECURSIVE {_EDGES},
und AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
reach(station, other) AS (
  SELECT station, station FROM nodes
  UNION
  SELECT reach.station, und.dst FROM reach JOIN und ON und.src = reach.other)
SELECT station, min(other) AS component, count(DISTINCT other) AS size FROM reach GROUP BY station"""

STATION_HOPS_FROM = f"""WITH RECURSIVE {_EDGES},
bfs(station, hops) AS (
  SELECT station, 0 FROM nodes WHERE station = 'Station_1'
  UNION
  SELECT edges.dst, bfs.hops + 1 FROM bfs JOIN edges ON edges.src = bfs.station
  WHERE bfs.hops < (SELECT count(*) FROM nodes))
SELECT station, CAST(min(hops) AS INT) AS hops FROM bfs GROUP BY station"""

FEED_DAY_COMPLETENESS = f"""WITH {CURRENT}, files AS (
  SELECT DISTINCT split_part(file_name, '/', 1) AS feed,
         make_date(CAST(regexp_extract(file_name, 'rawTransportDataOf_([0-9]{{2}})_([0-9]{{4}})\\.csv$', 2) AS INT),
                   CAST(regexp_extract(file_name, 'rawTransportDataOf_([0-9]{{2}})_([0-9]{{4}})\\.csv$', 1) AS INT), 1) AS month_start
  FROM latest WHERE regexp_matches(file_name, 'rawTransportDataOf_(0[1-9]|1[0-2])_[0-9]{{4}}\\.csv$')),
days AS (SELECT feed, CAST(unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY)) AS DATE) AS Date FROM files),
d AS (SELECT split_part(source_file, '/', 1) AS feed, {_d('Date')} AS Date, count(*) AS trips FROM cur GROUP BY 1, 2),
w AS (SELECT days.feed, days.Date, CAST(dayofweek(days.Date) + 1 AS INT) AS day_of_week, coalesce(trips, 0) AS trips
      FROM days LEFT JOIN d ON days.feed = d.feed AND days.Date = d.Date),
r AS (SELECT *, row_number() OVER (PARTITION BY feed, day_of_week ORDER BY trips) AS rn,
             count(*) OVER (PARTITION BY feed, day_of_week) AS n FROM w),
u AS (SELECT feed, day_of_week, min(CASE WHEN rn = (50 * n + 99) // 100 THEN trips END) AS usual_trips FROM r GROUP BY 1, 2)
SELECT w.feed, Date, w.day_of_week, trips, usual_trips, trips / nullif(usual_trips, 0) AS ratio, trips < 0.5 * usual_trips AS partial
FROM w JOIN u ON w.feed = u.feed AND w.day_of_week = u.day_of_week"""

PROCESSED_ZONE_REPORT = f"""WITH {CURRENT}, {_enriched('cur')}
SELECT TransportType, Year, Month, count(*) AS trips, CAST(round(avg(Passengers)) AS DOUBLE) AS AvgPassengers,
       count(*) FILTER (DelayCategory = 'Pas de Retard') AS on_time, count(*) FILTER (DelayCategory = 'Retard Court') AS short_delay,
       count(*) FILTER (DelayCategory = 'Retard Moyen') AS medium_delay, count(*) FILTER (DelayCategory = 'Long Retard') AS long_delay,
       count(*) FILTER (DelayCategory = 'Unknown') AS unknown_delay, count(*) FILTER (PeakHour = 'Peak') AS peak_trips,
       avg(Duration_min) AS mean_duration
FROM enriched GROUP BY ALL"""
