"""Vectorised splitting and hashing of texts stored in a single UTF-8 byte buffer.

Ragged data is stored as a flat array plus offsets (`bounds`): segment `i` is
`flat[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
ROW_BYTES = 64

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def make_byte_table(value_fn: Callable[[bytes], int]) -> bytes:
    """Build a lookup table for `TextBuffer.translate` by applying `value_fn` to each byte value."""
    return bytes(value_fn(bytes([code])) for code in range(256))


NOT_SPACE = make_byte_table(lambda byte: not byte.isspace())


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    totals = np.zeros(len(bounds) - 1, dtype)
    is_nonempty = np.diff(bounds) > 0
    totals[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=dtype)
    return totals


def find_run_starts(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the indices where a segment starts or the value differs from the previous one."""
    is_run_start = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:-1])
    is_run_start[bounds] = True
    return np.flatnonzero(is_run_start[:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_RATIO_64
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling roughly `target_size`. Items are never split."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    return (
        slice(*endpoints)
        for endpoints in pairwise([0, *split_points.tolist(), len(sizes)])
        if endpoints[1]
    )


def slice_by_text_bytes(
    column: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of a text column that each cover roughly `target_bytes` bytes."""
    return slice_by_size(np.asarray(pc.binary_length(column)) + ROW_BYTES, target_bytes)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to roughly `target_bytes` bytes of `text` each, to bound memory per task."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_text_bytes(batch["text"], target_bytes)
    )


@dataclass(frozen=True)
class Spans:
    """Byte ranges in `TextBuffer.data`, grouped per text by `bounds`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TextBuffer:
    """The concatenated bytes of multiple texts, with the offsets of each text."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a view of a string or binary column. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def column(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def translate(self, table: bytes) -> TextBuffer:
        """Return a copy with each byte replaced by its entry in `table`."""
        return TextBuffer(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.bounds
        )

    def count(self, table: bytes) -> np.ndarray:
        """Count the bytes in each text that `table` maps to 1."""
        return segment_sums(self.translate(table).data, self.bounds)

    def without(self, drop_mask: np.ndarray) -> TextBuffer:
        """Return a copy without the bytes where `drop_mask` is true."""
        n_dropped_before = np.searchsorted(np.flatnonzero(drop_mask), self.bounds)
        return TextBuffer(self.data[~drop_mask], self.bounds - n_dropped_before)

    def padded(self, prefix: bytes, suffix: bytes) -> TextBuffer:
        """Return a copy with `prefix` and `suffix` added to each text."""
        prefix, suffix, separator = (
            pa.scalar(b, pa.large_binary()) for b in (prefix, suffix, b"")
        )
        return TextBuffer.of(
            pc.binary_join_element_wise(prefix, self.column(), suffix, separator)
        )

    def runs(self, table: bytes) -> Spans:
        """Return the maximal runs of bytes that `table` maps to the same non-zero class."""
        classes = self.translate(table).data
        starts = find_run_starts(classes, self.bounds)
        nonzero_runs = np.flatnonzero(classes[starts])
        ends = np.append(starts, len(classes))[nonzero_runs + 1]
        starts = starts[nonzero_runs]
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash over the full contents of each span."""
        windows = self._windows()
        sizes = spans.ends - spans.starts
        first_blocks = windows[spans.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(first_blocks + sizes.astype(np.uint64) * _GOLDEN_RATIO_64)
        long_spans = np.flatnonzero(sizes > 8)
        n_extra_blocks = (sizes[long_spans] - 1) // 8
        block_indices = concat_ranges(1, n_extra_blocks)
        block_starts = (
            np.repeat(spans.starts[long_spans], n_extra_blocks) + 8 * block_indices
        )
        remaining_bytes = (
            np.repeat(spans.ends[long_spans], n_extra_blocks) - block_starts
        )
        block_hashes = mix64(
            (windows[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)])
            ^ mix64(block_indices)
        )
        hashes[long_spans] = mix64(
            hashes[long_spans]
            + segment_sums(block_hashes, sizes_to_bounds(n_extra_blocks), np.uint64)
        )
        return hashes

    def byte_grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return byte n-grams (`order` 1 to 7) as little-endian integers, with per-text bounds."""
        sizes = np.diff(self.bounds)
        counts = np.maximum(sizes - order + 1, 0)
        is_valid_start = np.ones(len(self.data), bool)
        is_valid_start[concat_ranges(self.bounds[:-1] + counts, sizes - counts)] = False
        return (self._windows() & _LOW_BYTE_MASKS[order]).view(np.int64)[
            is_valid_start
        ], sizes_to_bounds(counts)

    def _windows(self) -> np.ndarray:
        """Return the 8-byte sliding window at each offset as a little-endian integer."""
        padded_data = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded_data, strides=(1,))


def hash_sequences(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Combine the `length` consecutive word hashes at each of `starts` into one hash."""
    combined = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(mix64(np.arange(length)) | np.uint64(1)):
        combined += word_hashes[offset:][starts] * multiplier
    return mix64(combined)


def window_starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of all `length`-element sliding windows per segment, and their bounds."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    return concat_ranges(bounds[:-1], counts), sizes_to_bounds(counts)


def count_values(arrays: Iterable[np.ndarray]) -> pa.Table:
    """Return the distinct values (`gram`) and counts (`n`) across one or more integer arrays."""
    partial_counts = [
        pa.table(list(np.unique_counts(array)), ["gram", "n"]) for array in arrays
    ]
    total_counts = (
        pa.concat_tables(partial_counts)
        .group_by("gram", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return total_counts.rename_columns({"n_sum": "n"})
