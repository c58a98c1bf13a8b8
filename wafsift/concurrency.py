"""Helpers that increase parallelism for small jobs and limit partition size for large inputs."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafsift.session import rows_per_task

_MAX_CONCURRENT_STEPS = 8
_MAX_TASKS_PER_SPLIT = 16
_BUCKETS_PER_TASK = 16


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run the steps in threads that inherit the caller's job group, and return their results.

    If a step fails, the others still finish before the first error is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` evenly if it has fewer partitions than there are cores.

    Markup and JSON compress so well that a single file split can take minutes to parse. Large
    inputs already have enough splits and are not shuffled.
    """
    num_splits = df.rdd.getNumPartitions()
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        _MAX_TASKS_PER_SPLIT * num_splits,
    )
    return df.repartition(num_partitions) if num_partitions > num_splits else df


def repartition_by_row_count(
    df: DataFrame,
    keys: Sequence[str],
    n_rows: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Repartition materialized data to roughly `spark.wafsift.rowsPerTask` rows per task at most.

    Rows with the same key share a partition, except that skewed keys are salted with a row hash.
    Skew is detected per hash bucket, which keeps memory use low regardless of key cardinality.
    Passing `n_rows` avoids one scan of `df`. Passing `key_counts`, a smaller DataFrame whose
    `count` column sums to the row count of each key, avoids another.
    """
    spark = df.sparkSession
    max_rows = rows_per_task(spark)
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows <= max_rows:
        return df
    num_partitions = max(
        math.ceil(n_rows / max_rows), spark.sparkContext.defaultParallelism
    )
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_partitions * _BUCKETS_PER_TASK))
    if key_counts is None:
        key_counts = df.select(*keys, F.lit(1).alias("count"))
    bucket_counts = key_counts.groupBy(bucket).agg(F.sum("count").alias("count"))
    skewed_buckets = bucket_counts.filter(F.col("count") > max_rows / 2).collect()
    salt = F.when(
        bucket.isin([bucket_id for bucket_id, _ in skewed_buckets]),
        F.xxhash64(*df.columns),
    )
    return df.repartition(num_partitions, *keys, salt)
