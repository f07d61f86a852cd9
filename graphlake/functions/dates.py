"""Timestamp and UTC offset functions. All are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from graphlake.functions import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
MIN_SECONDS = -62135596800
MAX_SECONDS = 253402300799

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000


def is_seconds_out_of_range(seconds: Column) -> Column:
    """Check whether epoch seconds fall outside the years 1 to 9999."""
    return ~seconds.between(MIN_SECONDS, MAX_SECONDS)


def epoch_to_timestamp(seconds: Column, microseconds: Column) -> Column:
    """Convert Unix time to a timestamp, falling back to the epoch if seconds are out of range."""
    micros = seconds * MICROS_PER_SECOND + microseconds
    return timestamp_micros(when(is_seconds_out_of_range(seconds), 0).otherwise(micros))


def offset_bytes(minutes: Column, negative_utc: Column) -> Column:
    """Format an offset as ``+HHMM`` or ``-HHMM``; ``negative_utc`` turns zero into ``-0000``."""
    minutes = coalesce(minutes.cast("bigint"), lit(0))
    sign = when((minutes < 0) | ((minutes == 0) & negative_utc), "-").otherwise("+")
    abs_minutes = F.abs(minutes)
    return format_string(
        "%s%02d%02d", sign, floor(abs_minutes / 60), abs_minutes % 60
    ).cast("binary")


def parse_offset_minutes(raw_offset: ColumnOrName) -> Column:
    """Parse offset bytes such as ``+0530`` into minutes east of UTC; 0 if malformed."""
    text = as_column(raw_offset).cast("string")
    hhmm = when(~text.rlike(r"\A[+-][0-9]{4}\z"), 0).otherwise(text.cast("int"))
    return ((hhmm / 100).cast("int") * 60 + hhmm % 100).cast("smallint")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return _seconds_to_date(unix_seconds(timestamp))


def local_date(timestamp: ColumnOrName, offset_minutes: ColumnOrName) -> Column:
    """Return the date of a timestamp at a UTC offset; a null offset is treated as UTC."""
    return _seconds_to_date(_local_seconds(timestamp, offset_minutes))


def local_hour(timestamp: ColumnOrName, offset_minutes: ColumnOrName) -> Column:
    """Return the hour (0-23) of a timestamp at a UTC offset; a null offset is treated as UTC."""
    second_of_day = pmod(
        _local_seconds(timestamp, offset_minutes), lit(SECONDS_PER_DAY)
    )
    return (second_of_day / SECONDS_PER_HOUR).cast("int")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def _local_seconds(timestamp: ColumnOrName, offset_minutes: ColumnOrName) -> Column:
    return (
        unix_seconds(timestamp)
        + coalesce(as_column(offset_minutes).cast("int"), lit(0)) * 60
    )


def _seconds_to_date(seconds: Column) -> Column:
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))
