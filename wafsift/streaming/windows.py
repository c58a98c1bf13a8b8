"""Behaviour windows over a log stream, either updated indefinitely or emitted once on close."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from wafsift.inputs import Inputs
from wafsift.models.autoencoder import Autoencoder, with_anomaly_flag
from wafsift.operators.behavior import WINDOW_INPUTS, WINDOW_KEY, behavior_windows
from wafsift.sources.tables import Batch, Table
from wafsift.sources.workspace import create_local_dataframe
from wafsift.stores.open_windows import OpenWindowBuffer
from wafsift.stores.windows import WindowStore
from wafsift.streaming.runner import StreamHandle, for_each_batch

_BATCH_LIMIT_OPTIONS = {"maxfilespertrigger", "maxbytespertrigger"}


def aggregate_closed_windows(
    inputs: Inputs,
    output: str,
    result_table: Table,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
) -> StreamHandle:
    """Append `aggregate_fn(logs)` to `result_table` exactly once for each closed window's logs.

    Files are not guaranteed to be in event-time order, so a window closes only after all
    available files are read; batch size limits are ignored. See `OpenWindowBuffer` for how
    logs that arrive after their window has closed are handled.
    """
    options = {
        k: v
        for k, v in inputs.stream_options.items()
        if k.lower() not in _BATCH_LIMIT_OPTIONS
    }
    stream = replace(inputs, stream_options=options).log_stream()
    window_buffer = OpenWindowBuffer(inputs.spark, output)

    def process_batch(logs: DataFrame, batch: Batch) -> None:
        window_buffer.advance(
            logs,
            batch,
            lambda closed_df: result_table.append(aggregate_fn(closed_df), batch),
        )

    def read_results() -> DataFrame:
        if result_table.exists():
            return result_table.read()
        return aggregate_fn(
            create_local_dataframe(inputs.spark, [], stream.schema.toDDL())
        )

    return StreamHandle(
        [for_each_batch(stream, output, process_batch, interval)], read_results
    )


def score_windows(windows: DataFrame, model: Autoencoder) -> DataFrame:
    """Score windows against the model's stored threshold."""
    return with_anomaly_flag(windows, model).select(
        *WINDOW_KEY, "total_requests", "anomaly_score", "is_anomaly", "model_version"
    )


def start_live_windows(
    inputs: Inputs, output: str, interval: str | None = None
) -> StreamHandle:
    """Update a `WindowStore` incrementally. Late logs always update their window."""
    store = WindowStore(inputs.spark, output)
    logs = inputs.log_stream().select(*WINDOW_INPUTS)
    query = for_each_batch(logs, output, store.merge, interval)
    return StreamHandle([query], lambda: store.read().drop("last_batch"))


def start_closed_windows(
    inputs: Inputs, output: str, interval: str | None = None
) -> StreamHandle:
    """Append each closed window to `<output>/windows` exactly once.

    Logs outside the accepted event-time range are written to `<output>/untimely`.
    """
    result_table = Table(inputs.spark, f"{output}/windows/rows")
    return aggregate_closed_windows(
        inputs, output, result_table, behavior_windows, interval
    )


def start_anomaly_scoring(
    inputs: Inputs,
    output: str,
    interval: str | None = None,
    threshold: float | None = None,
) -> StreamHandle:
    """Score active sites' windows as they close, using the sites and model loaded at startup."""
    sites = inputs.sites()
    model = inputs.autoencoder().with_threshold(threshold)

    def aggregate_and_score(logs: DataFrame) -> DataFrame:
        return score_windows(behavior_windows(logs, sites), model).drop("model_version")

    result_table = Table(inputs.spark, f"{output}/rows")
    return aggregate_closed_windows(
        inputs, output, result_table, aggregate_and_score, interval
    )
