"""Visitor statistics and tracker logs in canonical, UTC form."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Store local time is UTC+3 without daylight saving.
STORE_UTC_OFFSET_HOURS = 3


def local_to_utc(local_ntz: Column, offset_hours: int = STORE_UTC_OFFSET_HOURS) -> Column:
    """A zone-less store-local time as a UTC instant (session zone is UTC)."""
    return local_ntz.cast("timestamp") - F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def utc_to_local(utc: Column, offset_hours: int = STORE_UTC_OFFSET_HOURS) -> Column:
    """A UTC instant as zone-less store-local time."""
    return (utc + F.make_dt_interval(F.lit(0), F.lit(offset_hours))).cast("timestamp_ntz")


def local_between(local_ntz: Column, start_utc: datetime, end_utc: datetime, offset_hours: int = STORE_UTC_OFFSET_HOURS) -> Column:
    """A stored local time within [start_utc, end_utc], compared on the stored column."""
    fmt = "%Y-%m-%d %H:%M:%S"
    shift = timedelta(hours=offset_hours)
    low = F.lit((start_utc + shift).strftime(fmt)).cast("timestamp_ntz")
    high = F.lit((end_utc + shift).strftime(fmt)).cast("timestamp_ntz")
    return local_ntz.between(low, high)


def visits(visitor_stats: DataFrame, offset_hours: int = STORE_UTC_OFFSET_HOURS) -> DataFrame:
    """One visit per visitor-statistics row, dated by its last visit in UTC."""
    return visitor_stats.select(
        F.col("ID").alias("visit_id"),
        local_to_utc(F.col("last_visit"), offset_hours).alias("last_visit"),
        F.col("hits"),
    )
