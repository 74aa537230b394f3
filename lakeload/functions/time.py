"""Zone-independent time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` for zone-less timestamps, whole seconds truncated toward zero."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return ((micros - (micros % F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def instant_seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` for instants, whole seconds truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return ((micros - (micros % F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))
