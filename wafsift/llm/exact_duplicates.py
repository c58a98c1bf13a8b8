"""Exact document deduplication after whitespace normalization.

Texts are partitioned by length and content hash, and each task selects the canonical document for
each text using a Patricia trie of the full byte strings. Subtrees that exceed the task's memory
budget are spilled to a table in shared storage and repartitioned according to their total size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wafsift.llm.frames import (
    doc_id,
    select_rows_by_key,
    get_num_shuffle_partitions,
    salted_join,
    text_or_empty,
)
from wafsift.llm.patricia import ENTRY_BYTES, PatriciaTrie
from wafsift.llm.texts import rebatch_by_text_bytes
from wafsift.sources.workspace import stage_as_parquet

TRIE_BYTES = 128 << 20

# Spilled entries populate `text`; resolved entries populate `text_sha256`.
_DEDUP_RESULT_SCHEMA = pa.schema(
    {
        "text": pa.binary(),
        "text_sha256": pa.string(),
        "keep_id": pa.int64(),
        "n_rows": pa.int64(),
    }
)


def normalized_text() -> Column:
    """Return the text with each run of ASCII whitespace collapsed to a single space."""
    return F.regexp_replace(
        text_or_empty(), r"[\x09-\x0D ](?:[\x09-\x0D ]+|(?<! ))", " "
    )


def find_exact_duplicates(
    docs_df: DataFrame, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every document.

    The smallest `doc_id` in each duplicate group is kept, with null IDs sorted last. Null and empty
    texts compare equal. Rows with the same ID and text all count toward `group_size` and get the
    same `kept` value. `trie_bytes` limits memory per task and does not affect the result.
    """
    canonical_df = _owners(docs_df, trie_bytes)
    hashed_df = docs_df.select(
        doc_id(), F.sha2(normalized_text(), 256).alias("text_sha256")
    )
    return salted_join(
        hashed_df, canonical_df, "text_sha256", "doc_id", canonical_df
    ).selectExpr(
        "doc_id",
        "keep_id",
        "n_rows AS group_size",
        "doc_id <=> keep_id AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Deduplicate by normalized text, keeping one row with the smallest `doc_id` per group."""
    canonical_df = _owners(docs_df, trie_bytes).select(
        F.struct("keep_id", "text_sha256").alias("row_key")
    )
    key = F.struct(
        doc_id().alias("keep_id"), F.sha2(normalized_text(), 256).alias("text_sha256")
    )
    return select_rows_by_key(docs_df, canonical_df, key)


def _owners(docs_df: DataFrame, trie_bytes: int) -> DataFrame:
    """Return `text_sha256`, `keep_id` and `n_rows` for each distinct text."""
    texts_df = docs_df.select(normalized_text().cast("binary").alias("text"), doc_id())
    pending_df = texts_df.mapInArrow(
        _deduplicate_within_batches, "text binary, keep_id long, n_rows long"
    )
    n_partitions = get_num_shuffle_partitions(docs_df)
    resolved_dfs = []
    while n_partitions:
        content_hash = F.xxhash64(F.lit(len(resolved_dfs)), "text")
        result_df = stage_as_parquet(
            pending_df.repartition(
                n_partitions, F.length("text"), content_hash
            ).mapInArrow(
                lambda batches: _select_canonical_docs(batches, trie_bytes),
                from_arrow_schema(_DEDUP_RESULT_SCHEMA),
            )
        )
        resolved_dfs.append(result_df.where("text_sha256 IS NOT NULL").drop("text"))
        pending_df = result_df.where("text_sha256 IS NULL").drop("text_sha256")
        spilled_bytes = (
            pending_df.agg(F.sum(F.length("text") + ENTRY_BYTES)).first()[0] or 0
        )
        n_partitions = -(-2 * spilled_bytes // trie_bytes)
    return reduce(DataFrame.union, resolved_dfs)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate duplicates in each batch so that a frequent text is shuffled once per batch."""
    for batch in batches:
        groups = pa.table(batch).group_by("text", use_threads=False)
        aggregated = groups.aggregate([("doc_id", "min"), ([], "count_all")])
        yield from rebatch_by_text_bytes(
            aggregated.rename_columns(["text", "keep_id", "n_rows"]).to_batches()
        )


def _select_canonical_docs(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    trie = PatriciaTrie(trie_bytes)
    for batch in rebatch_by_text_bytes(batches):
        entries = zip(*batch.to_pydict().values())
        if spilled := [evicted for entry in entries for evicted in trie.insert(*entry)]:
            texts, keep_ids, row_counts = zip(*spilled)
            yield pa.record_batch(
                [texts, [None] * len(texts), keep_ids, row_counts],
                schema=_DEDUP_RESULT_SCHEMA,
            )
    hashed_entries = (
        (hashlib.sha256(text).hexdigest(), *rest) for text, *rest in trie.entries()
    )
    for resolved in batched(hashed_entries, 10_000):
        yield pa.record_batch(
            [[None] * len(resolved), *zip(*resolved)], schema=_DEDUP_RESULT_SCHEMA
        )
