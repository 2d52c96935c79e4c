"""Truncate timestamps in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def utc_hour(timestamp: Column) -> Column:
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
