"""A gap-weighted subsequence kernel on words (Lodhi et al., 2002) and an SVM that uses it.

Two words are similar if they share three-character subsequences, contiguous or not. Each skipped
character multiplies an occurrence's weight by `DECAY`, and occurrences that skip more than two are
ignored. The kernel of two sentences is the sum over all their word pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wafsift.llm.texts import (
    sizes_to_bounds,
    find_run_starts,
    slice_by_size,
    mix64,
    concat_ranges,
)

DECAY = 0.6
MAX_SPAN = 5

# Exponent applied to the cosine similarity of two words to suppress coincidental matches.
DEGREE = 3

_CHARS_PER_CHUNK = 1 << 13
_CODE_BITS, _GAP_BITS = 44, 2

# Maps signed margins to the per-sample loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _extract_subsequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, hash and weight of each word's distinct subsequences.

    Weights are L2-normalised per word. Words are padded with a space on each side so that
    subsequences capture word boundaries.
    """
    sizes = np.asarray(pc.utf8_length(words)) + 2
    utf32_bytes = f" {'  '.join(words.to_pylist())} ".encode("utf-32-le")
    code_points = np.frombuffer(utf32_bytes, "<u4").astype(np.int64)
    first, second, third = (
        (mix64(3 * code_points + position) >> np.uint64(64 - _CODE_BITS)).view(np.int64)
        << _GAP_BITS
        for position in range(3)
    )
    first |= np.repeat(np.arange(len(words)), sizes) << (_CODE_BITS + _GAP_BITS)
    remaining_chars = -1 - concat_ranges(-sizes, sizes)
    # Pack each occurrence into one integer: word index, subsequence hash and gap count.
    occurrences = []
    for mid_offset, last_offset in combinations(range(1, MAX_SPAN), 2):
        packed = (
            first[:-last_offset]
            ^ second[mid_offset : mid_offset - last_offset]
            ^ third[last_offset:]
            ^ (last_offset - 2)
        )
        occurrences.append(packed[remaining_chars[:-last_offset] >= last_offset])
    keys = np.sort(np.concatenate(occurrences))
    run_starts = find_run_starts(keys >> _GAP_BITS, 0)
    occurrence_weights = (DECAY ** np.arange(1 << _GAP_BITS))[
        keys & (1 << _GAP_BITS) - 1
    ]
    weights = np.add.reduceat(occurrence_weights, run_starts)
    keys = keys[run_starts] >> _GAP_BITS
    word_ids = keys >> _CODE_BITS
    hashes = keys & (1 << _CODE_BITS) - 1
    return (
        word_ids,
        hashes,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


class Landmarks:
    """Landmark words for the kernel approximation, with an inverted index on their subsequences."""

    def __init__(self, words: pa.Array):
        self.words = words
        word_ids, hashes, weights = _extract_subsequences(words)
        order = np.argsort(hashes, kind="stable")
        self._word = word_ids[order]
        self._weights = weights[order]
        self._codes, self._sizes = np.unique_counts(hashes)

    def kernel(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between words (rows) and landmarks (columns) in row chunks."""
        starts = sizes_to_bounds(self._sizes)
        landmark_hashes = pa.array(self._codes)
        n_landmarks = len(self.words)
        for chunk in slice_by_size(
            np.asarray(pc.binary_length(words)) + 2, _CHARS_PER_CHUNK
        ):
            word_ids, hashes, weights = _extract_subsequences(words[chunk])
            indices = pc.index_in(hashes, landmark_hashes)
            is_matched = np.asarray(indices.is_valid())
            indices = indices.drop_null().to_numpy()
            sizes = self._sizes[indices]
            postings = concat_ranges(starts[indices], sizes)
            flat_indices = (
                np.repeat(word_ids[is_matched] * n_landmarks, sizes)
                + self._word[postings]
            )
            products = np.repeat(weights[is_matched], sizes) * self._weights[postings]
            cosines = np.bincount(
                flat_indices, products, (chunk.stop - chunk.start) * n_landmarks
            )
            yield np.multiply.reduce([cosines.astype(np.float32)] * DEGREE).reshape(
                -1, n_landmarks
            )


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first and second derivatives."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives."""
    error_prob = np.exp(-np.logaddexp(0, margins))
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def fit_linear(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray | float,
    loss_fn: Loss,
) -> tuple[np.ndarray, float]:
    """Fit a linear model with Newton's method and return its weights and bias.

    Minimises |weights|^2 / 2 + sum(sample_weights * loss).
    """
    signed_features = np.column_stack([features, np.ones(len(labels))])
    signed_features *= np.where(labels, 1, -1)[:, None]
    penalty = np.append(np.ones(features.shape[1]), 1e-4)

    def objective(weights: np.ndarray) -> float:
        return penalty @ weights**2 / 2 + np.sum(
            sample_weights * loss_fn(signed_features @ weights)[0]
        )

    weights = np.zeros(len(penalty))
    for _ in range(50):
        _, loss_grad, loss_hess = loss_fn(signed_features @ weights)
        gradient = penalty * weights + (sample_weights * loss_grad) @ signed_features
        is_active = loss_hess > 0
        scaled_features = signed_features[is_active]
        scaled_features *= np.sqrt(sample_weights * loss_hess)[is_active, None]
        step = np.linalg.solve(
            np.diag(penalty) + scaled_features.T @ scaled_features, gradient
        )
        if gradient @ step < 1e-6:
            break
        current_objective = objective(weights)
        while objective(weights - step) > current_objective:
            step /= 2
        weights -= step
    return weights[:-1], float(weights[-1])


def fit_svm(
    sentences: pa.ListArray, labels: np.ndarray, landmarks: Landmarks, cost: float
) -> tuple[np.ndarray, float]:
    """Fit an SVM on the Nystroem features of sentences, each a non-empty list of words.

    Returns one coefficient per landmark and the bias. A sentence's margin is the bias plus the sum,
    over its words, of the dot product of the word's kernel row and the coefficients.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.vstack([*landmarks.kernel(landmarks.words)]).astype(float)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-5] / np.sqrt(
        eigenvalues[eigenvalues > 1e-5]
    )
    words = sentences.flatten().dictionary_encode()
    word_kernel, word_ids = (
        np.vstack([*landmarks.kernel(words.dictionary)]),
        words.indices.to_numpy(),
    )
    split_points = sizes_to_bounds(sentences.value_lengths())[1:-1]
    sentence_kernel = np.array(
        [
            word_kernel[sentence].sum(axis=0)
            for sentence in np.split(word_ids, split_points)
        ]
    )
    del word_kernel
    weights, bias = fit_linear(
        sentence_kernel @ whitening.astype(np.float32), labels, cost, squared_hinge
    )
    return whitening @ weights, bias
