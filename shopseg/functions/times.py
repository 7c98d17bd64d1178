"""UTC hours and days of a timestamp column, whatever the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(c: str) -> Column:
    """Start of the UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_micros(c) / 3_600_000_000) * 3600)


def utc_day(c: str) -> Column:
    """The UTC date."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / 86_400_000_000).cast("int"))
