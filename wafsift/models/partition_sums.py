"""Tree aggregation of model-sized arrays, such as gradients, computed per partition."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Arrays = list[np.ndarray]

FAN_IN = 256

_PARTIAL_SUM_SCHEMA = "part int, arrays binary"


def add_arrays(terms: Iterable[Arrays]) -> Arrays | None:
    """Return the element-wise sum of equally shaped lists of arrays, or None if there are none."""
    total = None
    for term in terms:
        total = (
            term if total is None else [a + b for a, b in zip(total, term, strict=True)]
        )
    return total


def _sum_partials(partials: Iterable[tuple[int, bytes]]) -> Arrays | None:
    return add_arrays(pickle.loads(payload) for _, payload in sorted(partials))


def _serialize_partial(partition_id: int, arrays: Arrays) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": pa.array([partition_id], pa.int32()), "arrays": [pickle.dumps(arrays)]}
    )


def _merge_partials(key: tuple, partials: pa.Table) -> pa.Table:
    total = _sum_partials(
        zip(partials["part"].to_pylist(), partials["arrays"].to_pylist())
    )
    return pa.Table.from_batches([_serialize_partial(key[0].as_py(), total)])


def sum_over_batches(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], Arrays],
    n_partitions: int,
    fan_in: int = FAN_IN,
) -> Arrays | None:
    """Sum `aggregate_batch` over all Arrow batches of `df`, which has `n_partitions` partitions.

    Partial sums are tree-reduced, so no process receives more than `fan_in` of them. They are added
    in partition order, so the floating-point result does not depend on task timing.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = add_arrays(map(aggregate_batch, batches))
        if total is not None:
            yield _serialize_partial(TaskContext.get().partitionId(), total)

    partials = df.mapInArrow(aggregate_partition, _PARTIAL_SUM_SCHEMA)
    while n_partitions > fan_in:
        by_parent = partials.groupBy(F.expr(f"part div {fan_in} AS parent"))
        partials = by_parent.applyInArrow(_merge_partials, _PARTIAL_SUM_SCHEMA)
        n_partitions = math.ceil(n_partitions / fan_in)
    return _sum_partials(partials.collect())
