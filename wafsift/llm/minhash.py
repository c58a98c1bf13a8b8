"""Compute shingle sets and one-permutation MinHash signatures for one batch of texts at a time."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from wafsift.llm.texts import (
    NOT_SPACE,
    TextBuffer,
    sizes_to_bounds,
    find_run_starts,
    hash_sequences,
    mix64,
    segment_ids,
    concat_ranges,
)

_ASCII_LOWER = bytes(range(256)).lower()


def build_shingle_sets(
    column: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, along with their bounds.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_size`
    words produces a single shingle of all its words, and a text with no words produces none.
    """
    texts = TextBuffer.of(column).translate(_ASCII_LOWER)
    word_spans = texts.runs(NOT_SPACE)
    n_words = np.diff(word_spans.bounds)
    padded_bounds = sizes_to_bounds(np.maximum(n_words, shingle_size))
    word_hashes = np.zeros(padded_bounds[-1], np.uint64)
    word_hashes[concat_ranges(padded_bounds[:-1], n_words)] = texts.hashes(word_spans)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_size + 1, 1), 0)
    shingles = hash_sequences(
        word_hashes, concat_ranges(padded_bounds[:-1], n_shingles), shingle_size
    )
    bounds = sizes_to_bounds(n_shingles)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    distinct_indices = find_run_starts(shingles, bounds)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)


def generate_probe_orders(n_bins: int) -> np.ndarray:
    """Return a deterministic pseudorandom permutation of all bins for each bin."""
    return np.argsort(mix64(np.arange(n_bins**2)).reshape(n_bins, n_bins), axis=1)


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, probe_orders: np.ndarray
) -> np.ndarray:
    """Return one signature per set, with the minimum hash in each equal-width hash bin.

    An empty bin copies the first non-empty bin in its row of `probe_orders`. Because the rows are
    independent, this is the optimal densification of Shrivastava (2017). Empty sets get all zeros.
    """
    n_bins = len(probe_orders)
    bins = ((shingles >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)).view(
        np.int64
    )
    min_indices = find_run_starts(bins, bounds)
    cells = segment_ids(np.searchsorted(min_indices, bounds)), bins[min_indices]
    signatures = np.zeros((len(bounds) - 1, n_bins), np.uint64)
    is_filled = np.zeros(signatures.shape, bool)
    signatures[cells], is_filled[cells] = shingles[min_indices], True

    set_ids, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for probe in probe_orders.T:
        source_bins = probe[empty_bins]
        found = is_filled[set_ids, source_bins]
        signatures[set_ids[found], empty_bins[found]] = signatures[
            set_ids[found], source_bins[found]
        ]
        set_ids = set_ids[~found]
        empty_bins = empty_bins[~found]
        if not len(set_ids):
            break
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket key per signature and band, hashed from the band's index and values."""
    n_sets, n_bins = signatures.shape
    band_size = n_bins // n_bands
    band_hashes = hash_sequences(
        signatures.ravel(), np.arange(0, n_sets * n_bins, band_size), band_size
    )
    return (band_hashes.reshape(n_sets, n_bands) ^ mix64(np.arange(n_bands))).view(
        np.int64
    )
