"""The time range of logs that each job reads, relative to its as-of time."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafsift.functions.time import (
    MICROSECOND,
    TIME_SLOT_COLUMN,
    start_of_day,
    timestamp_literal,
    time_slot,
)
from wafsift.sources.tables import Batch


def between(
    logs: DataFrame, start: Column, end: Column, end_included: bool = True
) -> DataFrame:
    """Filter logs to the time range from `start` to `end`.

    The `log_date` predicate enables partition pruning. On the ingested table, the
    `TIME_SLOT_COLUMN` predicate also skips time slots outside the range within a day.
    """
    if TIME_SLOT_COLUMN in logs.columns:
        logs = logs.filter(
            F.col(TIME_SLOT_COLUMN).between(time_slot(start), time_slot(end))
            | F.isnull(TIME_SLOT_COLUMN)
        )
    ts = F.col("ts")
    in_date_range = F.col("log_date").between(start.cast("date"), end.cast("date"))
    return logs.filter(
        (ts >= start) & (ts <= end if end_included else ts < end) & in_date_range
    )


def filter_by_days(logs: DataFrame, days: Collection[str] | None) -> DataFrame:
    """Filter logs to the given `yyyy-MM-dd` dates, or return all logs if `days` is None."""
    if days is None:
        return logs
    return logs.filter(
        F.col("log_date").isin([date.fromisoformat(day) for day in days])
    )


def arrival_batches(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[datetime]
) -> Iterator[tuple[DataFrame, Batch]]:
    """Split rows by arrival time at the ascending `cutoffs` into batches numbered from 1.

    Each cutoff is an exclusive upper bound. A final batch holds the remaining rows.
    """
    for batch_id, cutoff in enumerate(cutoffs, start=1):
        yield df.filter(F.col(arrival_col) < timestamp_literal(cutoff)), Batch(
            arrival_col, batch_id
        )
        df = df.filter(F.col(arrival_col) >= timestamp_literal(cutoff))
    yield df, Batch(arrival_col, len(cutoffs) + 1)


@dataclass(frozen=True)
class ReadRange:
    """A time range of the given `length` that a job reads.

    If `days_back` is set, it starts at midnight that many days before the run and spans `length`
    minus one microsecond. Otherwise, it ends at the run's as-of time.
    """

    job_name: str
    kind: str
    length: timedelta
    days_back: int | None = None
    end_included: bool = True

    def bounds(self, as_of: Column) -> tuple[Column, Column]:
        """Return the start and end of the range for a run at `as_of`."""
        if self.days_back is None:
            return as_of - self.length, as_of
        start = start_of_day(as_of) - timedelta(days=self.days_back)
        return start, start + (self.length - MICROSECOND)

    def select(self, logs: DataFrame, as_of: datetime) -> DataFrame:
        """Filter logs to the range for a run at `as_of`."""
        return between(logs, *self.bounds(timestamp_literal(as_of)), self.end_included)


TRAINING_ATTACKS = ReadRange(
    "traversal_training", "attacks", timedelta(days=5), days_back=5
)
TRAINING_BENIGN = ReadRange("traversal_training", "benign", timedelta(hours=1))
TRAVERSAL_DETECTION = ReadRange(
    "traversal_detection", "logs", timedelta(hours=10), days_back=1
)
RECON_TRAINING = ReadRange(
    "recon_training", "logs", timedelta(days=1), days_back=10, end_included=False
)
RECON_DETECTION = ReadRange(
    "recon_detection", "logs", timedelta(minutes=5), days_back=1, end_included=False
)
VPS_DETECTION = ReadRange("vps_detection", "logs", timedelta(minutes=10))

READ_RANGES = (
    TRAINING_ATTACKS,
    TRAINING_BENIGN,
    TRAVERSAL_DETECTION,
    RECON_TRAINING,
    RECON_DETECTION,
    VPS_DETECTION,
)
