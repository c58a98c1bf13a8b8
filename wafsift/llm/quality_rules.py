"""Rule-based quality filtering: length and repetition thresholds and an n-gram likelihood ratio.

The ratio compares two multinomials over hashed unigrams and bigrams, as in Xie et al. (2023): one
fitted on the trusted documents and one on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.llm.frames import doc_id, mark_trusted, text_or_empty
from wafsift.llm.texts import (
    NOT_SPACE,
    TextBuffer,
    make_byte_table,
    hash_sequences,
    rebatch_by_text_bytes,
    mix64,
    segment_sums,
    window_starts,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOLS = make_byte_table(lambda byte: byte in b"#*$%&|<>")
_STARTS_WORD_CHARACTER = make_byte_table(
    lambda byte: not byte.isspace() and byte[0] >> 6 != 2
)
_WORD_OR_PUNCTUATION = make_byte_table(
    lambda byte: (
        0 if byte.isspace() else 1 if byte.isalnum() or not byte.isascii() else 2
    )
)


def _extract_hashed_features(
    texts: TextBuffer, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and per-text bounds for unigrams, then for bigrams.

    Tokens are words and runs of punctuation.
    """
    spans = texts.runs(_WORD_OR_PUNCTUATION)
    unigrams = texts.hashes(spans)
    starts, bigram_bounds = window_starts(spans.bounds, 2)
    bigrams = hash_sequences(unigrams, starts, 2)
    for hashes, bounds in ((unigrams, spans.bounds), (bigrams, bigram_bounds)):
        yield (hashes >> np.uint64(64 - bucket_bits)).view(np.int64), bounds


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, bucket_bits: int = 16, smoothing: float = 2.0
) -> np.ndarray:
    """Estimate log P(bucket | trusted) - log P(bucket | corpus) per bucket from all documents.

    `trusted` lists the trusted `doc_id`s. `smoothing` is added to each trusted bucket count, and a
    proportional amount to each corpus count, so the log ratios of sparse buckets stay near 0.
    Without trusted text, all log ratios are 0.
    """
    n_buckets = 1 << bucket_bits

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * n_buckets, np.int64)
        for batch in rebatch_by_text_bytes(batches):
            class_offsets = np.asarray(batch["is_trusted"]) * n_buckets
            for buckets, bounds in _extract_hashed_features(
                TextBuffer.of(batch["text"]), bucket_bits
            ):
                counts += np.bincount(
                    buckets + np.repeat(class_offsets, np.diff(bounds)),
                    None,
                    len(counts),
                )
        untrusted_counts, trusted_counts = counts.reshape(2, n_buckets)
        corpus_counts = untrusted_counts + trusted_counts
        observed = np.flatnonzero(corpus_counts)
        yield pa.record_batch(
            {
                "bucket": observed,
                "target": trusted_counts[observed],
                "raw": corpus_counts[observed],
            }
        )

    partial_counts = mark_trusted(docs, trusted).mapInArrow(
        count_features, "bucket long, target long, raw long"
    )
    buckets, *totals = (
        partial_counts.groupBy("bucket").sum("target", "raw").toArrow().columns
    )
    counts = np.zeros((2, n_buckets))
    counts[:, buckets.to_numpy()] = [column.to_numpy() for column in totals]
    trusted_counts, corpus_counts = counts
    return np.log(
        (trusted_counts + smoothing)
        / (
            corpus_counts * trusted_counts.sum() / max(corpus_counts.sum(), 1)
            + smoothing
        )
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(
    word_hashes: np.ndarray, word_bounds: np.ndarray
) -> np.ndarray:
    starts, bounds = window_starts(word_bounds, REPEAT_WINDOW)
    doc_salts = np.repeat(mix64(np.arange(len(bounds) - 1)), np.diff(bounds))
    window_hashes = hash_sequences(word_hashes, starts, REPEAT_WINDOW) ^ doc_salts
    sorted_hashes = np.sort(window_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    duplicate_starts = starts[np.asarray(pc.is_in(window_hashes, duplicate_hashes))]
    is_repeated = np.zeros(len(word_hashes), bool)
    is_repeated[duplicate_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_repeated, word_bounds)


def apply_quality_rules(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = -0.3
) -> DataFrame:
    """Compute quality metrics and filter flags per document. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`: number of words, and number of code points in them
    - `n_symbols`: number of `#*$%&|<>` characters
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line
    - `n_repeat_words`: number of words covered by a word 5-gram that repeats within the text
    - `base_failed`: fewer than 10 words (including empty texts), or more than 20% of them repeated
    - `kept`: `base_failed` is false and `log_ratio` is at least `min_log_ratio`
    - `log_ratio`: mean of `log_ratios` over the text's n-grams, or 0 if it has none

    Text similar to the trusted documents has a log ratio near or above 0. The default threshold
    rejects texts whose average n-gram is over a quarter less likely in trusted text than in the
    corpus.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    bucket_bits = len(log_ratios).bit_length() - 1

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            texts = TextBuffer.of(batch["text"])
            words = texts.runs(NOT_SPACE)
            log_ratio_sums, ngram_counts = np.zeros((2, len(batch)))
            for buckets, bounds in _extract_hashed_features(texts, bucket_bits):
                log_ratio_sums += segment_sums(
                    broadcast_ratios.value[buckets], bounds, np.float64
                )
                ngram_counts += np.diff(bounds)
            columns = {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "word_chars": texts.count(_STARTS_WORD_CHARACTER),
                "n_symbols": texts.count(_SYMBOLS),
                "n_dup_lines": [
                    _count_duplicate_lines(text) for text in texts.column().to_pylist()
                ],
                "n_repeat_words": _count_repeated_words(
                    texts.hashes(words), words.bounds
                ),
                "log_ratio": log_ratio_sums / np.maximum(ngram_counts, 1),
            }
            yield pa.record_batch(columns)

    integer_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    schema = ", ".join(
        [*(f"{name} long" for name in integer_columns), "log_ratio double"]
    )
    n_words = F.col("n_words")
    fails_base_rules = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    is_kept = ~fails_base_rules & (F.col("log_ratio") >= min_log_ratio)
    metrics_df = docs.select(doc_id(), text_or_empty()).mapInArrow(
        compute_metrics, schema
    )
    return metrics_df.select(
        *integer_columns,
        fails_base_rules.alias("base_failed"),
        is_kept.alias("kept"),
        "log_ratio",
    )
