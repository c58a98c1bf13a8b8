"""Toxicity classification with a sentence-level string-kernel SVM.

Labels are usually document-level, although only a few sentences of a toxic document are toxic.
Training therefore derives sentence labels first, as in multiple-instance learning (Andrews et al.,
2002): the top-scoring sentences of each document inherit its label. The first round scores words by
how strongly their stems are associated with the toxic label; later rounds use the fitted SVM.
"""

from __future__ import annotations

import random
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wafsift.llm.frames import doc_id, text_or_empty
from wafsift.llm.string_kernel import Landmarks, fit_linear, fit_svm, logistic
from wafsift.llm.texts import (
    NOT_SPACE,
    Spans,
    TextBuffer,
    sizes_to_bounds,
    make_byte_table,
    rebatch_by_text_bytes,
    segment_ids,
    concat_ranges,
    segment_sums,
    slice_by_text_bytes,
)
from wafsift.session import SEED
from wafsift.sources.workspace import stage_as_parquet

# Longer sentences are scored in consecutive chunks of this many words.
SENTENCE_WORDS = 32

_BLOCK_BYTES = 32 << 20
_STEM_BYTES = (4, 5, 6, 7, 8, 10, 32)
_N_STEMS = 4096
_SENTENCES_PER_DOCUMENT = 2
_MAX_TRAINING_SENTENCE_LENGTH = 2000

# Sentences within this tolerance of the clean-class margin add no evidence, however many there are.
_LEEWAY = 0.25

_LETTER, _SPACE, _STOP, _FILLER = range(4)
_BYTE_CLASSES = make_byte_table(
    lambda byte: (
        _LETTER
        if byte.isalpha() or not byte.isascii()
        else _SPACE if byte.isspace() else _STOP if byte in b".!?" else _FILLER
    )
)

_EXAMPLE_SCHEMA = pa.schema(
    {"toxic": pa.bool_(), "witness": pa.string(), "sentence": pa.string()}
)


@dataclass(frozen=True)
class Sentences:
    """Texts split into sentences and words; `words` indexes into the deduplicated `vocabulary`."""

    vocabulary: pa.Array
    words: np.ndarray
    sentence_bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Sentences:
        """Split one or more texts at newlines and at whitespace following `.`, `!` or `?`.

        Words are lowercased and stripped of digits and punctuation, and consecutive single letters
        are merged, so `I.d.i.o.t` and `i d i o t` both normalise to `idiot`.
        """
        words, n_words, n_sentences = zip(
            *(_split_sentences(column[chunk]) for chunk in slice_by_text_bytes(column))
        )
        encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        bounds = (
            sizes_to_bounds(np.concatenate(sizes)) for sizes in (n_words, n_sentences)
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), *bounds)


def _split_sentences(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all words, the word count per sentence and the sentence count per text."""
    texts = TextBuffer.of(pc.utf8_lower(column)).padded(b"", b"\n")
    byte_classes = texts.translate(_BYTE_CLASSES).data
    data = texts.data.copy()
    data[1:][(byte_classes[:-1] == _STOP) & (byte_classes[1:] == _SPACE)] = ord("\n")
    texts = TextBuffer(data, texts.bounds).without(byte_classes >= _STOP)
    runs = texts.runs(NOT_SPACE)
    sizes = runs.ends - runs.starts
    line_ends = np.searchsorted(runs.starts, np.flatnonzero(texts.data == ord("\n")))
    is_word_start = np.ones(len(sizes) + 1, bool)
    is_word_start[1:-1] = (sizes[1:] > 1) | (sizes[:-1] > 1)
    is_word_start[line_ends] = True
    word_starts = np.flatnonzero(is_word_start)
    words = (
        TextBuffer(data[byte_classes == _LETTER], sizes_to_bounds(sizes)[word_starts])
        .column()
        .cast(pa.string())
    )

    line_bounds = np.searchsorted(word_starts, np.append(0, line_ends))
    n_chunks = -(-np.diff(line_bounds) // SENTENCE_WORDS)
    sentence_starts = np.repeat(
        line_bounds[:-1], n_chunks
    ) + SENTENCE_WORDS * concat_ranges(0, n_chunks)
    text_bounds = np.searchsorted(
        sentence_starts, np.searchsorted(word_starts, runs.bounds)
    )
    return words, np.diff(sentence_starts, append=len(words)), np.diff(text_bounds)


@dataclass(frozen=True)
class SentenceClassifier:
    """A fitted SVM. A sentence is toxic if `bias` plus the sum of its word scores exceeds 0."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return each word's contribution to the sentence margin."""
        scores = [
            kernel_chunk @ self.coefficients
            for kernel_chunk in self.landmarks.kernel(words)
        ]
        return np.concatenate([np.zeros(0), *scores])

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Return log-scaled features per text: max sentence score, sum of squared scores, length.

        Scores are capped at the SVM margin, so obfuscation does not lower the score of a sentence
        that stays beyond it.
        """
        sentences = Sentences.of(column)
        word_scores = self.word_scores(sentences.vocabulary)[sentences.words]
        margins = (
            segment_sums(word_scores, sentences.sentence_bounds, np.float64) + self.bias
        )
        sentence_scores = np.maximum(
            np.minimum(margins, 1) - max(self.bias, -1) - _LEEWAY, 0
        )
        max_scores = np.zeros(len(column))
        np.maximum.at(max_scores, segment_ids(sentences.text_bounds), sentence_scores)
        sum_of_squares = segment_sums(
            sentence_scores**2, sentences.text_bounds, np.float64
        )
        return np.log1p(
            np.column_stack(
                [max_scores, sum_of_squares, np.diff(sentences.text_bounds) / 100]
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence SVM with logistic calibration. If `machine` is None, all scores are `base_rate`."""

    base_rate: float
    machine: SentenceClassifier | None = None
    weights: np.ndarray | None = None
    bias: float = 0.0

    def scores(self, column: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        if self.machine is None:
            return np.full(len(column), self.base_rate)
        logits = self.machine.evidence(column) @ self.weights + self.bias
        return np.exp(-np.logaddexp(0, -logits))


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and `predicted`, which is 1 if `score` >= 0.5.

    Scores every sentence and requires no shuffle. A text with no words gets the baseline score for
    all-zero features.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _BLOCK_BYTES):
            scores = broadcast_model.value.scores(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    scored_df = docs_df.select(doc_id(), text_or_empty()).mapInArrow(
        score_batches, "doc_id long, score double"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    documents_per_class: int = 4000,
    n_landmarks: int = 256,
    n_rounds: int = 2,
    cost: float = 4.0,
) -> ToxicityModel:
    """Train a model on documents or single sentences, using the `toxic` column of `labels_df`.

    Samples at most `documents_per_class` texts per class by a hash of `doc_id`. Spark processes the
    full texts; the SVM is fitted on up to two sentences from each per round. Null ids and labels
    are ignored, an id with conflicting labels is treated as toxic, and duplicate ids keep the
    lexicographically smallest text. If the classes cannot be separated, for example because one is
    missing, the model predicts the base rate of toxic labels for every text.
    """
    sample_df, class_counts = _training_sample(docs_df, labels_df, documents_per_class)
    base_rate = class_counts[True] / max(class_counts.total(), 1)
    sample_counts = {
        label: min(class_counts[label], documents_per_class) for label in (False, True)
    }
    if not all(sample_counts.values()):
        return ToxicityModel(base_rate)

    classifier, clean_examples = None, []
    score_words = _build_stem_scorer(sample_df, sample_counts)
    for _ in range(n_rounds):
        examples = _select_top_sentences(sample_df, score_words)
        toxic_examples = [example for is_toxic, *example in examples if is_toxic]
        clean_examples = [
            example for is_toxic, *example in examples if not is_toxic
        ] + clean_examples
        if toxic_examples and clean_examples:
            classifier = _fit_sentence_classifier(
                toxic_examples, clean_examples, n_landmarks, cost
            )
            score_words = classifier.word_scores
    if classifier is None:
        return ToxicityModel(base_rate)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _BLOCK_BYTES):
            features = list(classifier.evidence(batch["text"]))
            yield pa.record_batch({"toxic": batch["toxic"], "evidence": features})

    feature_rows = sorted(
        sample_df.mapInArrow(
            extract_features, "toxic boolean, evidence array<double>"
        ).collect()
    )
    is_toxic, features = map(np.array, zip(*feature_rows))
    sample_weights = np.where(
        is_toxic,
        class_counts[True] / sample_counts[True],
        class_counts[False] / sample_counts[False],
    )
    calibration_params = _fit_calibration_curve(
        features, is_toxic, sample_weights / sample_weights.mean()
    )
    return ToxicityModel(base_rate, classifier, *calibration_params)


def _fit_calibration_curve(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression, constrained so that length can lower a score but never raise it."""
    weights, bias = fit_linear(features, is_toxic, sample_weights, logistic)
    if weights[-1] > 0:
        return fit_linear(features * [1, 1, 0], is_toxic, sample_weights, logistic)
    return weights, bias


def _training_sample(
    docs_df: DataFrame, labels_df: DataFrame, documents_per_class: int
) -> tuple[DataFrame, Counter[bool]]:
    """Return a stratified sample (`toxic`, `text`) and the class counts before sampling."""
    valid_labels_df = stage_as_parquet(
        labels_df.groupBy(doc_id())
        .agg(F.max(F.col("toxic").cast("int") == 1).alias("toxic"))
        .dropna()
        .join(docs_df.select(doc_id()).distinct(), "doc_id")
    )
    toxic_df, clean_df = (
        valid_labels_df.where(condition)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(documents_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    labelled_docs_df = docs_df.select(doc_id(), text_or_empty()).join(
        F.broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    sample_df = stage_as_parquet(
        labelled_docs_df.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    )
    return sample_df.drop("doc_id"), Counter(
        dict(valid_labels_df.groupBy("toxic").count().collect())
    )


def _stem_hashes(words: pa.Array) -> np.ndarray:
    """Return prefix hashes, with one row per word and one column per length in `_STEM_BYTES`."""
    texts = TextBuffer.of(words)
    starts, ends = texts.bounds[:-1], texts.bounds[1:]
    prefix_spans = (
        Spans(starts, np.minimum(starts + n, ends), texts.bounds) for n in _STEM_BYTES
    )
    return np.column_stack([texts.hashes(spans) for spans in prefix_spans]).view(
        np.int64
    )


def _build_stem_scorer(
    sample_df: DataFrame, sample_counts: dict[bool, int]
) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that scores each word by the chi-squared statistic of its most toxic stem."""

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            sentences = Sentences.of(batch["text"])
            stems = _stem_hashes(sentences.vocabulary)
            word_ids_by_doc = np.split(
                sentences.words, sentences.sentence_bounds[sentences.text_bounds[1:-1]]
            )
            stems_by_doc = [
                np.unique_counts(stems[word_ids]).values for word_ids in word_ids_by_doc
            ]
            is_toxic = np.repeat(
                np.asarray(batch["toxic"]),
                [len(doc_stems) for doc_stems in stems_by_doc],
            )
            stem_labels = pa.table(
                {
                    "stem": np.concatenate(stems_by_doc),
                    "toxic": is_toxic.astype(np.int64),
                }
            )
            counts = stem_labels.group_by("stem").aggregate(
                [("toxic", "sum"), ("toxic", "count")]
            )
            yield from counts.to_batches()

    toxic_rate = sample_counts[True] / (sample_counts[True] + sample_counts[False])
    residual = F.sum("toxic_sum") - toxic_rate * F.sum("toxic_count")
    top_stems = (
        sample_df.mapInArrow(count_stems, "stem long, toxic_sum long, toxic_count long")
        .groupBy("stem")
        .agg((residual * F.abs(residual) / F.sum("toxic_count")).alias("strength"))
        .where("strength > 0")
        .orderBy(F.desc("strength"), "stem")
        .limit(_N_STEMS)
        .toArrow()
    )
    top_stem_hashes = top_stems["stem"].combine_chunks()
    stem_scores = np.append(top_stems["strength"], 0)

    def score_words(words: pa.Array) -> np.ndarray:
        stems = _stem_hashes(words)
        indices = pc.index_in(stems.ravel(), top_stem_hashes).fill_null(-1).to_numpy()
        return stem_scores[indices].reshape(stems.shape).max(axis=1)

    return score_words


def _select_top_sentences(
    sample_df: DataFrame, score_words: Callable[[pa.Array], np.ndarray]
) -> list[tuple[bool, str, str]]:
    """Return (label, witness, sentence) for each document's top-scoring sentences.

    Sentences are ranked by their witness, the highest-scoring word. A toxic document contributes
    only sentences whose score is positive and at least half that of its top sentence.
    """

    def select_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _BLOCK_BYTES):
            sentences = Sentences.of(batch["text"])
            vocabulary, bounds = (
                sentences.vocabulary.to_pylist(),
                sentences.sentence_bounds,
            )
            word_scores = score_words(sentences.vocabulary).round(9)[sentences.words]
            sentence_scores = np.maximum.reduceat(word_scores, bounds[:-1])
            examples = []
            for doc_idx, is_toxic in enumerate(batch["toxic"].to_pylist()):
                start, end = sentences.text_bounds[doc_idx : doc_idx + 2]
                ranked_indices = start + np.argsort(
                    -sentence_scores[start:end], kind="stable"
                )
                for sentence_idx in ranked_indices[:_SENTENCES_PER_DOCUMENT]:
                    span = slice(bounds[sentence_idx], bounds[sentence_idx + 1])
                    words = [vocabulary[word_id] for word_id in sentences.words[span]]
                    is_eligible = (
                        not is_toxic
                        or 0
                        < sentence_scores[sentence_idx]
                        >= sentence_scores[ranked_indices[0]] / 2
                    )
                    if (
                        is_eligible
                        and sum(map(len, words)) <= _MAX_TRAINING_SENTENCE_LENGTH
                    ):
                        examples.append(
                            (
                                is_toxic,
                                words[word_scores[span].argmax()],
                                " ".join(words),
                            )
                        )
            if examples:
                yield pa.record_batch(list(zip(*examples)), schema=_EXAMPLE_SCHEMA)

    return sorted(
        sample_df.mapInArrow(
            select_examples, from_arrow_schema(_EXAMPLE_SCHEMA)
        ).collect()
    )


def _fit_sentence_classifier(
    toxic_examples: list[list[str]],
    clean_examples: list[list[str]],
    n_landmarks: int,
    cost: float,
) -> SentenceClassifier:
    """Fit the SVM on (witness, sentence) examples, using the most frequent witnesses as landmarks.

    Each toxic sentence is augmented with a copy that has a random letter inserted into its witness.
    This shifts the margin far enough to cover such obfuscations.
    """
    toxic_word_counts, clean_word_counts = (
        Counter(word for word, _ in examples)
        for examples in (toxic_examples, clean_examples)
    )
    top_words = toxic_word_counts.most_common(
        n_landmarks * 2 // 3
    ) + clean_word_counts.most_common(n_landmarks)
    landmarks = Landmarks(pa.array(list(dict(top_words))[:n_landmarks]))

    rng = random.Random(SEED)
    label_by_sentence = {sentence: False for _, sentence in clean_examples}
    for witness, sentence in toxic_examples:
        insert_pos = rng.randint(1, len(witness))
        obfuscated = (
            witness[:insert_pos]
            + rng.choice(string.ascii_lowercase)
            + witness[insert_pos:]
        )
        label_by_sentence |= {
            sentence: True,
            sentence.replace(witness, obfuscated): True,
        }
    sentences = pc.split_pattern(pa.array(list(label_by_sentence)), " ")
    labels = np.array(list(label_by_sentence.values()))
    return SentenceClassifier(landmarks, *fit_svm(sentences, labels, landmarks, cost))
