"""Pack documents into fixed-capacity training sequences, splitting only oversized documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wafsift.llm.frames import (
    ROWS_PER_SLICE,
    doc_id,
    get_num_shuffle_partitions,
    text_or_empty,
)
from wafsift.llm.packing_plan import Placement, plan_packing
from wafsift.llm.texts import rebatch_by_text_bytes
from wafsift.llm.vocabulary import Vocabulary
from wafsift.sources.workspace import create_local_dataframe, stage_as_parquet

SEQUENCE_CAPACITY = 2048

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_token_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32) for every piece.
    `eos_token_id` is appended to each document, so an empty text yields a single one-token piece.
    Only documents longer than `capacity` are split, and every piece after the first is full.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.text_encoder()
        for batch in rebatch_by_text_bytes(batches):
            pieces = []
            for document_id, text in zip(*batch.to_pydict().values()):
                token_ids = np.append(encode(text), np.uint32(eos_token_id)).astype(
                    "<u4", copy=False
                )
                bounds = [
                    0,
                    *range(
                        len(token_ids) % capacity or capacity,
                        len(token_ids) + 1,
                        capacity,
                    ),
                ]
                for piece_index, (start, end) in enumerate(pairwise(bounds)):
                    piece = token_ids[start:end]
                    pieces.append(
                        (document_id, piece_index, start, len(piece), piece.tobytes())
                    )
            yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        tokenize_and_split, from_arrow_schema(_PIECE_SCHEMA)
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    small_piece_fractions: Sequence[float] = (1 / 4, 1 / 3),
    n_groups: int = 512,
) -> DataFrame:
    """Add or replace `sequence_id` and `offset` for pieces with a `length` from 1 to `capacity`.

    Packing is global: one plan is built from the length histogram for each value in
    `small_piece_fractions`, and the plan with the fewest sequences is joined to the pieces on
    length and rank within that length. Sequences are numbered from 0 and have no gaps. Pieces of
    equal length are ranked by row hash, so the result is independent of input order.
    """
    hashed_df = stage_as_parquet(
        pieces.select(
            F.col("length").cast("long"), F.struct("*").alias("row")
        ).withColumn("mark", F.xxhash64("row"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(hashed_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    plans = (
        plan_packing(length_counts, capacity, fraction, n_groups)
        for fraction in small_piece_fractions
    )
    placements = create_local_dataframe(
        pieces.sparkSession,
        min(plans, key=lambda plan: plan.n_sequences).placements,
        ", ".join(f"{name} long" for name in Placement._fields),
    )
    assigned_df = (
        _rank_within_length(hashed_df, length_counts)
        .join(F.broadcast(placements), "length")
        .withColumn("nth", F.col("rank") - F.col("first_rank"))
        .where("nth >= 0 AND nth < n_pieces")
    )
    output_row = (
        F.col("row")
        .withField("sequence_id", F.expr("first_sequence + nth DIV per_sequence"))
        .withField("offset", F.expr("first_offset + nth % per_sequence * length"))
    )
    return assigned_df.select(output_row.alias("row")).select("row.*")


def _rank_within_length(df: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Add a zero-based `rank` within each length, salting frequent lengths to avoid skew."""
    max_slices = 4 * get_num_shuffle_partitions(df)
    slices_per_length = [
        (length, min(-(-n // ROWS_PER_SLICE), max_slices))
        for length, n in length_counts.items()
    ]
    slices_per_length = create_local_dataframe(
        df.sparkSession, slices_per_length, "length long, width long"
    )
    salted_df = df.join(F.broadcast(slices_per_length), "length").withColumn(
        "slice", F.pmod("mark", "width")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    slice_offsets = (
        salted_df.groupBy("length", "slice").count().withColumn("earlier", rank_offset)
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("mark")
    )
    rank = F.col("earlier") + rank_in_slice - 1
    return salted_df.join(slice_offsets, ["length", "slice"]).withColumn("rank", rank)
