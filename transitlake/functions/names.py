"""Facts carried by a delivered file's name, ``<feed>/rawTransportDataOf_MM_YYYY.csv``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHLY_NAME = r"rawTransportDataOf_([0-9]{2})_([0-9]{4})\.csv\z"


def feed_of(file_name) -> Column:
    """Text before the first '/', the sending feed."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "/", 1)


def covered_month(file_name, valid_only: bool = False) -> Column:
    """Month the file covers, from its name; NULL when the name has no monthly pattern."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    m = F.when(c.rlike(MONTHLY_NAME), F.regexp_extract(c, MONTHLY_NAME, 1).cast("int"))
    if valid_only:
        m = F.when(m.between(1, 12), m)
    return m


def covered_year(file_name) -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.when(c.rlike(MONTHLY_NAME), F.regexp_extract(c, MONTHLY_NAME, 2).cast("int"))
