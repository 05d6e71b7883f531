"""Transit-trip ingestion, enrichment and reporting on Spark.

Raw trip lines arrive as one CSV file per feed and month. The library cleans their clocks and
dates, enriches each trip (duration, calendar parts, delay class, per-file peak flag), keeps one
processed output per source file, archives consumed inputs and answers the route, delay and
ridership reports. Every operator is a DataFrame-to-DataFrame function built from Spark's own
expressions, so the work runs on the executors and Catalyst plans it.
"""

__all__ = ["schema"]
