"""Pack documents into compressed blocks for joins with tables that cannot be broadcast.

Shuffling one row per word or n-gram would move many times the corpus size. Instead, each block
looks up its distinct keys once and is cogrouped with the lookup results on its block ID.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wafsift.llm.texts import ROW_BYTES, rebatch_by_text_bytes


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return zstandard.compress(sink.getvalue())


def deserialize_table(serialized: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by `serialize_table`."""
    return pa.ipc.open_stream(zstandard.decompress(serialized.as_buffer())).read_all()


def group_into_blocks(
    docs_df: DataFrame,
    payload_cols: Sequence[str],
    build_payloads: Callable[[pa.Table], Sequence[pa.Table]],
    block_bytes: int,
) -> GroupedData:
    """Return one row per block of about `block_bytes` of text, grouped by the `block` ID.

    `build_payloads` converts a block's rows into one table per column in `payload_cols`, stored
    serialized. Rows are sorted first so that a retried task produces identical blocks.
    """

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for batch in rebatch_by_text_bytes(batches, max(block_bytes // 16, 1)):
            buffer.append(batch)
            buffered_bytes += batch.nbytes + ROW_BYTES * len(batch)
            if buffered_bytes >= block_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(iter_blocks(batches)):
            block_id = block["partition"][0].as_py() << 32 | block_index
            payloads = [
                [serialize_table(table)]
                for table in build_payloads(block.drop_columns("partition"))
            ]
            yield pa.record_batch([[block_id], *payloads], ["block", *payload_cols])

    sorted_df = docs_df.sortWithinPartitions(*docs_df.columns)
    schema = ", ".join(
        ["block long", *(f"{col_name} binary" for col_name in payload_cols)]
    )
    blocks_df = sorted_df.withColumn("partition", F.spark_partition_id()).mapInArrow(
        serialize_blocks, schema
    )
    return blocks_df.groupBy("block")
