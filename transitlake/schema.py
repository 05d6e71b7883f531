"""Declared schemas of the raw, enriched and listing tables.

Schemas are declared, never inferred: inference would turn clock text such as ``08:05`` into
timestamps and ``24:10`` into text, depending on what a file happens to contain.
"""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The nine raw columns in the order of the feed's CSV header.
RAW_COLUMNS = [
    "Date",
    "TransportType",
    "Route",
    "DepartureTime",
    "ArrivalTime",
    "Passengers",
    "DepartureStation",
    "ArrivalStation",
    "Delay",
]

# Raw lines as delivered: every field is text except the two counts.
RAW_TEXT_SCHEMA = StructType(
    [
        StructField("Date", StringType()),
        StructField("TransportType", StringType()),
        StructField("Route", StringType()),
        StructField("DepartureTime", StringType()),
        StructField("ArrivalTime", StringType()),
        StructField("Passengers", IntegerType()),
        StructField("DepartureStation", StringType()),
        StructField("ArrivalStation", StringType()),
        StructField("Delay", IntegerType()),
    ]
)

# Raw trips once typed: Date becomes a date, clocks stay text.
RAW_SCHEMA = StructType(
    [StructField("Date", DateType())] + [f for f in RAW_TEXT_SCHEMA.fields if f.name != "Date"]
)

# The seven columns the enrichment adds after the raw nine.
ENRICHED_EXTRA = [
    StructField("Duration_min", IntegerType()),
    StructField("Year", IntegerType()),
    StructField("Month", IntegerType()),
    StructField("DayOfMonth", IntegerType()),
    StructField("DayOfWeek", IntegerType()),
    StructField("DelayCategory", StringType()),
    StructField("PeakHour", StringType()),
]

ENRICHED_SCHEMA = StructType(RAW_SCHEMA.fields + ENRICHED_EXTRA)
ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]

# Enriched trips as stored in the processed zone: one partition per source file.
PROCESSED_SCHEMA = StructType(ENRICHED_SCHEMA.fields + [StructField("source_file", StringType())])
PROCESSED_COLUMNS = [f.name for f in PROCESSED_SCHEMA.fields]
