"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(c: Column | str) -> Column:
    """Calendar day in UTC of a timestamp, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


MICROS_PER_HOUR = 3_600_000_000


def utc_hour(c: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
