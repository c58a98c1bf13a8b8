"""Exact-size random splits, samples and folds, independent of input order and partitioning.

Rows are ordered by a seeded hash of their ID. A histogram of the hash identifies the few buckets
that span a split boundary. Only those buckets are sorted; no other rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wafsift.operators.lookup import Lookup
from wafsift.session import SEED
from wafsift.sources.workspace import materialize_with_metrics

TEST_FRACTION = 0.2
TUNING_FRACTION = 0.1
FOLDS = 3


def _with_random_bucket(
    df: DataFrame,
    id_cols: Sequence[str],
    stratum_col: str,
    boundaries_fn: Callable[[Column], list[Column]],
    seed: int,
) -> DataFrame:
    """Add `_part`, the number of `boundaries_fn(stratum size)` values below a row's random rank."""
    df, metrics = materialize_with_metrics(df, rows_in_all=F.count("*"))
    # Use about sqrt(n) buckets to keep both the histogram and the per-bucket sorts small.
    bucket_bits = max(metrics["rows_in_all"].bit_length() // 2, 1)
    row_hash = F.xxhash64(F.lit(seed), *id_cols)
    bucketed = df.withColumn("_bucket", F.shiftright(row_hash, 64 - bucket_bits))

    stratum_window = Window.partitionBy(stratum_col)
    cumulative_count = F.sum("count").over(stratum_window.orderBy("_bucket"))
    histogram = bucketed.groupBy(stratum_col, "_bucket").count()
    histogram = histogram.select(
        stratum_col,
        "_bucket",
        (cumulative_count - F.col("count")).alias("_before"),
        cumulative_count.alias("_last"),
        F.sum("count").over(stratum_window).alias("_size"),
    )
    boundaries = boundaries_fn(F.col("_size"))

    def get_split_index(position: Column) -> Column:
        return sum((position > boundary).cast("int") for boundary in boundaries)

    first_split = get_split_index(F.col("_before") + 1)
    bucket_split = F.when(first_split == get_split_index(F.col("_last")), first_split)
    bucket_lookup = Lookup(histogram.withColumn("_part", bucket_split))
    joined = bucket_lookup.join(bucketed, [stratum_col, "_bucket"])

    rank = F.row_number().over(
        Window.partitionBy(stratum_col, "_bucket").orderBy(row_hash, *id_cols)
    )
    boundary_rows = (
        joined.filter("_part IS NULL")
        .withColumn("_position", F.col("_before") + rank)
        .select(*df.columns, get_split_index(F.col("_position")).alias("_part"))
    )
    return (
        joined.filter("_part IS NOT NULL")
        .select(*df.columns, "_part")
        .union(boundary_rows)
    )


def _even_boundaries(count: Column, n_splits: int) -> list[Column]:
    return [F.floor(count * i / n_splits) for i in range(1, n_splits)]


def stratified_split(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add `split` ("train" or "test") and, for training rows, a 0-based cross-validation `fold`.

    For each label, `test_fraction` of the rows (rounded to the nearest row) go to the test set
    and the rest are distributed evenly across the folds. Labels must not be null.
    """

    def get_boundaries(size: Column) -> list[Column]:
        n_test = F.round(size * test_fraction)
        return [
            n_test,
            *(n_test + offset for offset in _even_boundaries(size - n_test, FOLDS)),
        ]

    assigned = _with_random_bucket(df, id_cols, label_col, get_boundaries, seed)
    return assigned.selectExpr(
        "* EXCEPT (_part)",
        "if(_part = 0, 'test', 'train') AS split",
        "nullif(_part, 0) - 1 AS fold",
    )


def draw_sample(
    df: DataFrame,
    id_cols: Sequence[str],
    fraction: float = TUNING_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add `in_sample` and, for sampled rows, a 0-based cross-validation `fold`.

    The sample contains `fraction` of the rows, rounded to the nearest row with a minimum of one.
    """

    def get_boundaries(size: Column) -> list[Column]:
        sample_size = F.greatest(F.round(size * fraction), F.lit(1))
        return [*_even_boundaries(sample_size, FOLDS), sample_size]

    assigned = _with_random_bucket(
        df.withColumn("_all", F.lit(True)), id_cols, "_all", get_boundaries, seed
    )
    return assigned.selectExpr(
        "* EXCEPT (_part, _all)",
        f"_part < {FOLDS} AS in_sample",
        f"nullif(_part, {FOLDS}) AS fold",
    )
