"""Helpers for starting, draining and stopping streaming queries.

Given a trigger `interval` such as "1 minute", a stream runs until it is stopped. Without one,
it processes the available data and terminates, and can later resume from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wafsift.sources.tables import Batch


@dataclass(frozen=True)
class StreamHandle:
    """A handle to running queries. `read` returns their currently stored output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the result. Stop them all if one fails."""
        try:
            running = self.queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()
        return self.read()

    def catch_up(self) -> DataFrame:
        """Block until all available data is processed and return the result so far."""
        for query in self.queries:
            query.processAllAvailable()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. They can be restarted with the same output directory."""
        for query in self.queries:
            query.stop()


def _build_stream_writer(
    df: DataFrame, output_dir: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    ).trigger(**trigger)


def append_to_parquet(
    df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamHandle:
    """Append each row exactly once to the Parquet table `<output_dir>/rows`."""
    query = _build_stream_writer(df, output_dir, interval).start(
        f"{output_dir}/rows", "parquet"
    )
    return StreamHandle(
        [query],
        lambda: df.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/rows"),
    )


def for_each_batch(
    df: DataFrame,
    output_dir: str,
    handler: Callable[[DataFrame, Batch], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `handler` for each micro-batch. A restart may replay the last batch with the same id.

    Spark cannot prune columns based on what `handler` uses, so `df` should contain only those.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, Batch("stream", batch_id))

    return (
        _build_stream_writer(df, output_dir, interval)
        .foreachBatch(handle_batch)
        .start()
    )
