"""UTC calendar buckets computed from the instant, independent of the session time zone."""

from pyspark.sql import Column, functions as F

_US_PER_HOUR = 3_600_000_000
_US_PER_DAY = 86_400_000_000


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_US_PER_HOUR)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_US_PER_DAY)).cast("int"))


def time_bucket(ts: Column, minutes: int) -> Column:
    """Number of the stretch of ``minutes`` that a timestamp falls into; rises with time."""
    return F.floor(F.unix_micros(ts) / F.lit(minutes * 60_000_000))
