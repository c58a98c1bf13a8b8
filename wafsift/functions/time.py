"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

Spark's `date_trunc`, `date_format` and `unix_timestamp` convert through the session time zone,
which shifts values that fall in a daylight-saving gap. These helpers do not depend on the session
time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
TIME_SLOT_COLUMN = "time_slot"

# Measure intervals from year 1 so that they are non-negative and truncation always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECONDS_BEFORE_EPOCH = int((datetime(1970, 1, 1) - datetime.min).total_seconds())


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    if dt.tzinfo is None:
        return dt
    return dt.astimezone(timezone.utc).replace(tzinfo=None)


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a `timestamp_ntz` literal that supports predicate pushdown."""
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(dt).isoformat(sep=' ')}'")


def epoch_seconds(ts: Column) -> Column:
    """Convert `ts` to seconds since the Unix epoch, rounded down."""
    return (ts - F.expr(_ORIGIN)).cast("bigint") - _SECONDS_BEFORE_EPOCH


def time_slot(ts: Column) -> Column:
    """Return the index of the five-minute bucket containing `ts`, stored in `TIME_SLOT_COLUMN`.

    Parquet data skipping works on integers, but not on `timestamp_ntz`.
    """
    return F.floor(epoch_seconds(ts) / 300)


def from_epoch(offset: Column, unit: str = "SECOND") -> Column:
    """Return the timestamp `offset` units after the Unix epoch."""
    return F.expr(_EPOCH) + offset * F.expr(f"INTERVAL 1 {unit}")


def period_start(ts: Column, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing `ts`, preserving nulls.

    Spark's `window` uses plain integer arithmetic but drops rows with a null timestamp, so nulls
    are coalesced first. A projection can contain only one distinct `window` expression.
    """
    window = F.window(F.coalesce(ts, F.expr(_EPOCH)), f"{seconds} seconds")
    return F.when(F.isnotnull(ts), window["start"])


def floor_time(ts: Column, minutes: int) -> Column:
    """Round `ts` down to a multiple of `minutes`, which must evenly divide a day."""
    if minutes < 1 or 24 * 60 % minutes:
        raise ValueError(f"a window of {minutes} minutes does not divide a day")
    return period_start(ts, 60 * minutes)


def start_of_day(ts: Column) -> Column:
    """Truncate `ts` to the start of its day."""
    return ts.cast("date").cast("timestamp_ntz")


def format_timestamp(ts: Column) -> Column:
    """Format `ts` as `yyyy-MM-dd HH:mm:ss`."""
    return F.substring(ts.cast("string"), 1, 19)


def format_file_timestamp(ts: Column) -> Column:
    """Format `ts` as `yyyyMMdd_HHmm` for use in file and directory names."""
    return F.translate(F.substring(ts.cast("string"), 1, 16), " -:", "_")


def last_closed_window(as_of: Column, minutes: Column) -> tuple[Column, Column]:
    """Return the start and end of the latest reporting window that had closed by `as_of`.

    Window ends are multiples of `minutes` counted from the top of each hour, so at 10:58 a
    7-minute window ended at 10:56 and a 90-minute window at 10:00.
    """
    one_minute = F.expr("INTERVAL 1 MINUTE")
    end = floor_time(as_of, 1) - (F.minute(as_of) % minutes) * one_minute
    return end - minutes * one_minute, end
