"""Mergeable, bounded-size HyperLogLog sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**12 registers give a standard error of 1.6% for large counts.
_MIN_REGISTER_BITS = 12


def distinct_sketch(column: str, max_exact_count: int) -> Column:
    """Aggregate the column's non-null values into a HyperLogLog sketch.

    A sketch stays in sparse mode until its values would fill 3/32 of its registers, so small groups
    use little space and are counted exactly. Values are hashed first because the sketch would
    otherwise ignore empty strings.
    """
    register_bits = max((max_exact_count * 32 // 3).bit_length(), _MIN_REGISTER_BITS)
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), register_bits
    )


def distinct_estimate(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independent of insertion order.

    An unmerged sketch bases its estimate on its update history. Merging it with itself forces it
    to use only its registers.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
