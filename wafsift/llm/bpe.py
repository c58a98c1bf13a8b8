"""Byte-level BPE that encodes each distinct word in the corpus once.

Each block of documents is split into pre-tokens ("words") and dictionary-encoded as one word index
per position. Its distinct words are hash-partitioned into shards. Each shard encodes and caches a
word on first use and returns the token IDs to each requesting block, which reassembles them by
position. A word is shuffled once per block, regardless of its frequency.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.llm.blocks import serialize_table, group_into_blocks, deserialize_table
from wafsift.llm.frames import doc_id, get_num_shuffle_partitions, text_or_empty
from wafsift.llm.texts import TextBuffer, sizes_to_bounds, slice_by_size
from wafsift.llm.vocabulary import Vocabulary

_TOKENS_PER_CHUNK = 1 << 18


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = 16 << 20,
    round_trip: bool = False,
) -> DataFrame:
    """Return `doc_id` and the token `ids` of every document, without special tokens.

    Empty text produces no IDs. There are two shards per shuffle partition, and a task holds either
    the distinct words of one shard or the IDs of one block of about `block_bytes` of text.
    `round_trip` also adds the output of `decode` without passing IDs to a second Python process.
    """
    n_shards = 2 * get_num_shuffle_partitions(docs_df)
    pattern = vocabulary.pattern
    token_bytes = _build_token_bytes_lookup(vocabulary)

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        encoded_docs = _reassemble_documents(block, responses)
        if not round_trip:
            return encoded_docs
        decoded = [
            _concat_token_bytes(ids, token_bytes) for ids in encoded_docs["ids"].chunks
        ]
        return encoded_docs.append_column("decoded", pa.chunked_array(decoded))

    def encode_shard(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_cached = cache(
            lambda word: array("i", vocabulary.encode_word(word)).tobytes()
        )
        for batch in requests:
            word_lists = (
                deserialize_table(words)["word"].to_pylist() for words in batch["words"]
            )
            ids = [
                serialize_table(pa.table({"ids": list(map(encode_cached, words))}))
                for words in word_lists
            ]
            yield batch.select(["block", "shard"]).append_column(
                "ids", pa.array(ids, pa.binary())
            )

    blocks = group_into_blocks(
        docs_df.select(doc_id(), text_or_empty()),
        ["docs", "words", "positions"],
        lambda docs: _split_into_words(docs, pattern, n_shards),
        block_bytes,
    )
    requests_df = blocks.applyInArrow(
        _build_shard_requests, "block long, shard long, words binary"
    )
    # Compressed words are small but costly to encode, so AQE must not coalesce these partitions.
    shards = requests_df.repartition(
        get_num_shuffle_partitions(docs_df), "shard"
    ).groupBy("shard")
    responses_df = shards.applyInArrow(
        encode_shard, "block long, shard long, ids binary"
    )
    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    return blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
        finalize_block, schema
    )


def _split_into_words(docs: pa.Table, pattern: str, n_shards: int) -> list[pa.Table]:
    """Return tables of a block's documents, distinct words, and word index at each position.

    Words are indexed by descending frequency, and the indices are stored as consecutive byte
    planes, which compresses them to about 1.5 bytes each.
    """
    pretokenize = regex.compile(pattern).findall
    word_to_index = defaultdict(count().__next__)
    word_indices, word_counts = array("I"), []
    for text in docs["text"]:
        doc_words = pretokenize(text.as_py())
        word_indices.extend(map(word_to_index.__getitem__, doc_words))
        word_counts.append(len(doc_words))
    word_indices = np.asarray(word_indices)
    frequency_order = np.argsort(-np.bincount(word_indices), kind="stable")
    remapped_indices = np.argsort(frequency_order).astype("<u4")[word_indices]
    words = [word.encode() for word in word_to_index]
    shard_ids = np.array(
        [xxhash.xxh3_64_intdigest(word) % n_shards for word in words], np.int32
    )
    return [
        pa.table({"doc_id": docs["doc_id"], "n_words": word_counts}),
        pa.table({"word": pa.array(words, pa.binary()), "shard": shard_ids}).take(
            frequency_order
        ),
        pa.table({"planes": remapped_indices.view(np.uint8).reshape(-1, 4).T.ravel()}),
    ]


def _build_shard_requests(block: pa.Table) -> pa.Table:
    words = deserialize_table(block["words"][0]).sort_by("shard")
    shard_ids, sizes = np.unique_counts(words["shard"].to_numpy())
    payloads = [
        serialize_table(words.select(["word"]).slice(*span))
        for span in zip(sizes_to_bounds(sizes), sizes)
    ]
    columns = {
        "block": pa.repeat(block["block"][0], len(shard_ids)),
        "shard": shard_ids.astype(np.int64),
        "words": pa.array(payloads, pa.binary()),
    }
    return pa.table(columns)


def _reassemble_documents(block: pa.Table, responses: pa.Table) -> pa.Table:
    docs, words, word_indices = (
        deserialize_table(block[col_name][0])
        for col_name in ("docs", "words", "positions")
    )
    shard_results = [
        deserialize_table(ids)["ids"].combine_chunks()
        for ids in responses.sort_by("shard")["ids"]
    ]
    result_indices = np.argsort(np.argsort(words["shard"].to_numpy(), kind="stable"))
    word_token_ids = (
        pa.chunked_array(shard_results, pa.binary())
        .combine_chunks()
        .take(result_indices)
    )
    word_indices = (
        word_indices["planes"].to_numpy().reshape(4, -1).T.ravel().view("<u4")
    )
    n_words = docs["n_words"].to_numpy()
    word_bounds = sizes_to_bounds(n_words)
    chunks = []
    for row_slice in slice_by_size(n_words, _TOKENS_PER_CHUNK):
        bounds = word_bounds[row_slice.start : row_slice.stop + 1]
        ids = TextBuffer.of(word_token_ids.take(word_indices[bounds[0] : bounds[-1]]))
        id_bounds = ids.bounds[bounds - bounds[0]] // 4
        chunks.append(pa.ListArray.from_arrays(id_bounds, ids.data.view(np.int32)))
    return pa.table({"doc_id": docs["doc_id"], "ids": pa.chunked_array(chunks)})


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` to bytes, adding or replacing the `decoded` column.

    The token bytes lookup table is bounded by the vocabulary size and is broadcast to avoid a
    shuffle. A null list, or a list containing a null or unknown ID, decodes to null.
    """
    token_bytes_bc = encoded_df.sparkSession.sparkContext.broadcast(
        _build_token_bytes_lookup(vocabulary)
    )

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        slices = slice_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _TOKENS_PER_CHUNK
        )
        return pa.concat_arrays(
            [
                _concat_token_bytes(id_lists[row_slice], token_bytes_bc.value)
                for row_slice in slices
            ]
        )

    return encoded_df.withColumn("decoded", decode_ids("ids"))


def _build_token_bytes_lookup(vocabulary: Vocabulary) -> pa.Array:
    return pa.array(vocabulary.token_bytes(), pa.binary())


def _concat_token_bytes(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    sizes = id_lists.value_lengths().fill_null(0)
    is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    tokens = token_bytes.take(pc.if_else(is_known, ids, None))
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays(sizes_to_bounds(sizes), tokens), b""
    )
    return pc.if_else(id_lists.is_valid(), concatenated, None)
