"""Finalize behaviour windows without data loss or in-memory state.

Logs for open windows are buffered in a table. Closing windows is then a regular distributed
aggregation that can spill to disk, so a backlog of any size can be processed as one batch.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wafsift.concurrency import run_concurrently
from wafsift.functions.time import timestamp_literal
from wafsift.operators.behavior import WINDOW_INPUTS, WINDOW_MINUTES
from wafsift.sources.tables import Batch, Table

# Maximum delay between event time and ingestion time for a log to be included in its window.
ALLOWED_LATENESS = timedelta(minutes=10)


def is_on_time() -> Column:
    """Check that the log was ingested between `ts` and `ts + ALLOWED_LATENESS`; never null."""
    on_time = F.col("ingested_at").between(F.col("ts"), F.col("ts") + ALLOWED_LATENESS)
    return F.coalesce(on_time, F.lit(False))


def _has_window_key() -> Column:
    return F.expr("client_ip IS NOT NULL AND array_max(host_names) IS NOT NULL")


def _compute_watermark(logs: DataFrame) -> Column:
    """Return the latest event time minus `ALLOWED_LATENESS`, floored to a window boundary."""
    max_event_time = logs.agg(F.max("ts")).first()[0]
    window_duration = timedelta(minutes=WINDOW_MINUTES)
    offset = max(
        (max_event_time or datetime.min) - datetime.min - ALLOWED_LATENESS, timedelta()
    )
    return timestamp_literal(datetime.min + offset // window_duration * window_duration)


class OpenWindowBuffer:
    """Stores buffered logs in `<root>/open` and rejected logs in `<root>/untimely/rows`.

    A log is rejected with the `reason` "untimely" if it fails `is_on_time`, or "overtaken" if it
    was on time but its file arrived after the watermark had passed its window.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._waiting = Table(spark, f"{root}/open")
        self._set_aside = Table(spark, f"{root}/untimely/rows")

    def advance(
        self, logs: DataFrame, batch: Batch, emit: Callable[[DataFrame], None]
    ) -> None:
        """Process a batch and call `emit` with all logs of the windows that it closes.

        After a restart, `emit` may receive the same logs again for the same batch.
        """
        if self._waiting.has_applied(batch):
            return
        is_eligible = is_on_time() & _has_window_key()
        pending_logs = logs.filter(is_eligible).select(*WINDOW_INPUTS)
        reason = F.when(~is_on_time(), "untimely")
        if self._waiting.exists():
            buffered_logs = self._waiting.read()
            was_closed = F.col("ts") < _compute_watermark(buffered_logs)
            pending_logs = pending_logs.filter(~was_closed).unionByName(buffered_logs)
            reason = reason.when(is_eligible & was_closed, "overtaken")
        should_close = F.col("ts") < _compute_watermark(pending_logs)
        rejected_logs = logs.withColumn("reason", reason).filter("reason IS NOT NULL")
        run_concurrently(
            logs.sparkSession,
            lambda: emit(pending_logs.filter(should_close)),
            lambda: self._set_aside.append(rejected_logs, batch),
        )
        self._waiting.commit(
            pending_logs.filter(~should_close), self._waiting.folders(), [batch]
        )
        self._waiting.drop_own_unused()
