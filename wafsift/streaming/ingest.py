"""Streaming ingestion of raw documents into the typed log table."""

from __future__ import annotations

from wafsift.inputs import Inputs
from wafsift.stores.logs import LogStore
from wafsift.streaming.runner import StreamHandle, for_each_batch


def start_log_ingest(
    inputs: Inputs, output: str, interval: str | None = None
) -> StreamHandle:
    """Merge incoming deliveries into the `LogStore` at `output`.

    The store resolves conflicting versions of a log, so the stream needs no state to handle
    duplicate, replayed or out-of-order deliveries.
    """
    store = LogStore(inputs.spark, output)
    deliveries = inputs.stream("log_deliveries")
    query = for_each_batch(
        deliveries, output, lambda batch_df, _: store.ingest(batch_df), interval
    )
    return StreamHandle([query], store.documents)
