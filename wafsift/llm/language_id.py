"""Language identification with one Bloom filter of n-grams per language.

The filters are bit-sliced: a slot holds one bit per language, so the AND of an n-gram's slots is
the mask of all languages that contain it. The predicted language is the one that matches the most
n-grams in a text, after correcting for its filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wafsift.llm.frames import doc_id, text_or_empty
from wafsift.llm.texts import (
    TextBuffer,
    make_byte_table,
    mix64,
    segment_sums,
    count_values,
    slice_by_text_bytes,
)
from wafsift.sources.workspace import create_local_dataframe, stage_as_parquet

UNDETERMINED = "und"

_NGRAM_ORDERS = (3, 5)
_N_HASH_PROBES = 2
_SPACE = ord(" ")
_LETTER_TABLE = make_byte_table(
    lambda byte: byte[0] if byte.isalpha() or not byte.isascii() else _SPACE
)
_MAX_FILTER_BYTES = 256 << 20


def _normalize_texts(column: pa.Array) -> TextBuffer:
    """Lowercase and space-pad the texts, collapsing each run of ASCII non-letters to one space."""
    texts = (
        TextBuffer.of(pc.utf8_lower(column)).padded(b" ", b" ").translate(_LETTER_TABLE)
    )
    is_repeated_space = texts.data == _SPACE
    is_repeated_space[1:] &= is_repeated_space[:-1]
    is_repeated_space[texts.bounds[:-1]] = False
    return texts.without(is_repeated_space)


def _hash_to_slots(ngrams: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    """Yield the n-grams' slot indices for each probe, using multiply-shift hashing."""
    for multiplier in mix64(np.arange(_N_HASH_PROBES)) | np.uint64(1):
        hashed = ngrams.view(np.uint64) * multiplier
        hashed >>= np.uint64(64 - slot_bits)
        yield hashed.view(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, with the most common language first.

    Bit `i % 8` of `masks[i // 8, slot]` corresponds to `languages[i]`.
    """

    languages: tuple[str, ...]
    slot_bits: int
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, column: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that occur in each language."""
        texts = _normalize_texts(column)
        hits = np.zeros((len(column), len(self.languages)))
        totals = np.zeros(len(column))
        for order in _NGRAM_ORDERS:
            ngrams, bounds = texts.byte_grams(order)
            slots = list(_hash_to_slots(ngrams, self.slot_bits))
            totals += np.diff(bounds)
            for plane_index, plane in enumerate(self.masks):
                matches = np.bitwise_and.reduce([plane.take(probe) for probe in slots])
                for bit, counts in enumerate(
                    hits.T[8 * plane_index : 8 * plane_index + 8]
                ):
                    counts += segment_sums(matches & (1 << bit), bounds) >> bit
        fp_rates = self.false_positive_rates
        return (
            (hits / np.maximum(totals, 1)[:, None] - fp_rates) / (1 - fp_rates)
        ).clip(0, 1)

    def predict(self, column: pa.Array) -> pa.StructArray:
        """Return `lang_pred` and `score` for each text."""
        scores = np.vstack(
            [
                self.shares(column[row_slice])
                for row_slice in slice_by_text_bytes(column)
            ]
        )
        has_letter = np.asarray(pc.match_substring_regex(column, r"\p{L}"))
        scores[~has_letter] = -1
        scores = np.column_stack([scores, np.zeros(len(column))])
        labels = pa.array([*self.languages, UNDETERMINED]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1)], ["lang_pred", "score"]
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            column = batch["text"].filter(pc.equal(batch["lang"], language))
            chunks = (
                _normalize_texts(column[row_slice])
                for row_slice in slice_by_text_bytes(column)
            )
            counts = count_values(
                texts.byte_grams(order)[0]
                for texts in chunks
                for order in _NGRAM_ORDERS
            )
            yield from counts.append_column(
                "lang", pa.repeat(language, len(counts))
            ).to_batches()


def train_language_filters(
    docs_df: DataFrame,
    slot_bits: int = 20,
    min_share: float = 2e-6,
    max_odds: float = 8.0,
) -> LanguageFilters:
    """Train Bloom filters on the `text` and `lang` of all documents with a non-null `lang`.

    Each filter contains the byte 3-grams and 5-grams with a relative frequency of at least
    `min_share` in its language, unless another language uses them over `max_odds` times as often.
    The first rule caps a filter at 1 / `min_share` entries for any corpus; the second excludes
    quotations and mislabelled text. Each filter has 2 ** `slot_bits` slots, and together they must
    fit in 256 MB to be broadcast.
    """
    labelled_df = docs_df.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty()
    ).dropna()
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "gram long, n long, lang string"
    )
    counts_df = stage_as_parquet(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    max_languages = 8 * (_MAX_FILTER_BYTES >> slot_bits)
    totals = counts_df.groupBy("lang").agg(F.sum("n").alias("total"))
    totals = totals.orderBy(F.desc("total"), "lang").take(max_languages + 1)
    if len(totals) > max_languages:
        raise ValueError(
            f"over {max_languages} languages are too many to broadcast; lower slot_bits"
        )

    languages_df = create_local_dataframe(
        docs_df.sparkSession,
        [(lang_index, *row) for lang_index, row in enumerate(totals)],
        "number int, lang string, total long",
    )
    selected_ngrams_df = (
        counts_df.join(F.broadcast(languages_df), "lang")
        .withColumn("share", F.col("n") / F.col("total"))
        .filter(F.col("share") >= min_share)
        .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") * max_odds >= F.col("top_share"))
    )

    def compute_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slots in _hash_to_slots(batch["gram"].to_numpy(), slot_bits):
                yield pa.record_batch({"number": batch["number"], "slot": slots})

    bitset_words_df = (
        selected_ngrams_df.select("number", "gram")
        .mapInArrow(compute_slots, "number int, slot long")
        .groupBy("number", F.expr("slot DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, slot % 64))"))
    )
    lang_indices, word_indices, values = (
        column.to_numpy() for column in bitset_words_df.toArrow().columns
    )
    bitsets = np.zeros((len(totals), (1 << slot_bits) // 64), "<i8")
    bitsets[lang_indices, word_indices] = values
    masks = np.zeros((-(-len(totals) // 8), 1 << slot_bits), np.uint8)
    fp_rates = np.zeros(len(totals))
    for lang_index, bitset in enumerate(bitsets):
        bits = np.unpackbits(bitset.view(np.uint8), bitorder="little")
        masks[lang_index // 8] |= bits << lang_index % 8
        fp_rates[lang_index] = (bits.sum() / (len(bits) + 1)) ** _N_HASH_PROBES
    return LanguageFilters(
        tuple(row.lang for row in totals), slot_bits, masks, fp_rates
    )


def _predict_language(docs_df: DataFrame, filters: LanguageFilters) -> Column:
    filters_bc = docs_df.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("lang_pred string, score double")
    def predict(column: pa.Array) -> pa.Array:
        return filters_bc.value.predict(column)

    return predict(text_or_empty()).alias("prediction")


def identify_languages(docs_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score`, the fraction of n-grams found in that language.

    Ties go to the language with the most training text. If a text has no letters, or the filters
    contain no languages, the prediction is `und` with score 0.
    """
    return docs_df.select(doc_id(), _predict_language(docs_df, filters)).select(
        "doc_id", "prediction.*"
    )


def filter_identified_languages(
    docs_df: DataFrame, filters: LanguageFilters, min_score: float = 0.1
) -> DataFrame:
    """Keep documents that match a trained language with a score of at least `min_score`.

    Filters with no languages cannot reject any, so in that case only texts without letters are
    dropped.
    """
    if not filters.languages:
        return docs_df.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = docs_df.select(
        F.struct("*").alias("row"), _predict_language(docs_df, filters)
    )
    is_identified = F.col("prediction.lang_pred") != UNDETERMINED
    return predictions_df.filter(
        is_identified & (F.col("prediction.score") >= min_score)
    ).select("row.*")
