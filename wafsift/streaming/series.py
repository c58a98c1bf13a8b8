"""Anomaly detection on a stream of readings, using a saved time-series model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wafsift.functions.time import TIME_SLOT_COLUMN
from wafsift.inputs import Inputs
from wafsift.jobs.series import flag_anomalous_hours, load_series_model
from wafsift.operators.readings import (
    READING_KEY,
    aggregate_readings,
    windows_from_aggregates,
)
from wafsift.stores.windows import IncrementalWindowStore
from wafsift.streaming.runner import StreamHandle, for_each_batch


def start_series_detection(
    inputs: Inputs,
    output: str,
    interval: str | None = None,
    *,
    model: str,
    threshold: float | None = None,
) -> StreamHandle:
    """Maintain hourly metrics and anomaly scores. Late readings always update their window."""
    series_model = load_series_model(inputs.spark, model, threshold)

    def score_hourly_windows(partial_aggregates: DataFrame) -> DataFrame:
        return flag_anomalous_hours(
            windows_from_aggregates(partial_aggregates), series_model
        )

    store = IncrementalWindowStore(
        inputs.spark, output, READING_KEY, score_hourly_windows
    )
    query = for_each_batch(
        inputs.stream("events").drop("event_id"),
        output,
        lambda events, batch: store.merge(aggregate_readings(events), batch),
        interval,
    )
    return StreamHandle(
        [query], lambda: store.table.read().drop("log_date", TIME_SLOT_COLUMN)
    )
