"""Skew-tolerant deduplication and window operations over ordered groups.

A window function sends a whole group to one task. These operators either pre-aggregate the group
before the shuffle, or range-partition a large group into slices and carry one value between them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wafsift.operators.lookup import Lookup
from wafsift.session import rows_per_task
from wafsift.sources.workspace import materialize, materialize_with_metrics


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    agg_fn: Callable,
) -> DataFrame:
    non_key_cols = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(non_key_cols, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def earliest_log(logs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest log per key by `ts` (nulls last), breaking ties by smallest `log_id`."""
    return _deduplicate_by_key(logs, keys, [F.isnull("ts"), "ts", "log_id"], F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the last row for each key when sorted by `order_by`."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the number of rows in the largest group."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def _with_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Add a `_slice` ID that increases with `order_by` within each group.

    Returns the DataFrame and whether it was range-partitioned to split oversized groups.
    """
    max_rows = rows_per_task(df.sparkSession)
    df, stats = materialize_with_metrics(
        df.withColumn("_slice", F.lit(0)), rows_in_all=F.count("*")
    )
    if stats["rows_in_all"] <= max_rows or max_group_size(df, keys) <= max_rows:
        return df, False
    partitioned = df.repartitionByRange(
        stats["rows_in_all"] // max_rows + 1, *keys, *order_by
    )
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id())), True


def _slice_window(keys: Sequence[str], is_split: bool) -> WindowSpec:
    """Return a window spec partitioned by group and, where needed, by slice.

    Unsplit groups are partitioned by their keys alone, so a later aggregation can reuse the shuffle.
    """
    return (
        Window.partitionBy(*keys, "_slice")
        if is_split or not keys
        else Window.partitionBy(*keys)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the cumulative sum of `amount` per group, including the current row.

    `order_by` must be unique within a group and `keys` non-null. An amount of 1 gives row numbers.
    """
    df, is_split = _with_slices(df, keys, order_by)
    slice_window = _slice_window(keys, is_split).orderBy(*order_by)
    total = F.sum(amount).over(slice_window.rowsBetween(Window.unboundedPreceding, 0))
    if is_split:
        group_window = Window.partitionBy(*keys).orderBy("_slice")
        offset = F.sum("_amount").over(group_window) - F.col("_amount")
        slices = df.groupBy(*keys, "_slice").agg(F.sum(amount).alias("_amount"))
        slices = slices.select(*keys, "_slice", offset.alias("_carried"))
        df = Lookup(slices).join(df, [*keys, "_slice"])
        total += F.col("_carried")
    return df.withColumn(output_col, total).drop("_slice", "_carried")


def with_next_value(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Add `output_col`: the next greater value of `column` in the group, or null for the last row.

    `column` must be unique within a group and `keys` non-null.
    """
    df, is_split = _with_slices(df, keys, [column])
    next_value = F.lead(column).over(_slice_window(keys, is_split).orderBy(column))
    if is_split:
        next_slice_start = F.lead("_first").over(
            Window.partitionBy(*keys).orderBy("_slice")
        )
        slices = df.groupBy(*keys, "_slice").agg(F.min(column).alias("_first"))
        slices = slices.select(*keys, "_slice", next_slice_start.alias("_carried"))
        df = Lookup(slices).join(df, [*keys, "_slice"])
        next_value = F.coalesce(next_value, "_carried")
    return df.withColumn(output_col, next_value).drop("_slice", "_carried")
