"""Random forest scoring for DataFrames with URL feature columns.

`with_forest_scores` and `with_most_probable_class` need no shuffle, so they also work on streams.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.functions.urls import URL_FEATURES
from wafsift.models.forest import with_class_counts
from wafsift.models.trees import Forest
from wafsift.operators.ordering import max_group_size
from wafsift.session import rows_per_task

# A log is classified as an attack if its probability is strictly above this threshold.
ATTACK_CUTOFF = 0.5

# The probability grid is broadcast; this limit keeps it within 8 MB.
MAX_GRID_CELLS = 1_000_000
_MAX_GRID_SPLIT_VALUE = 20_000
_MAX_CACHED_VECTORS = 500_000


def feature_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow integer columns into a matrix with one row per record."""
    return np.column_stack([np.asarray(column, dtype=np.int64) for column in columns])


def with_forest_scores(df: DataFrame, forest: Forest) -> DataFrame:
    """Add the attack `probability` and the 0/1 `prediction`.

    The split thresholds divide the feature space into a grid with a constant probability per cell.
    Small grids are used as a lookup table in the JVM; otherwise a Python UDF traverses the trees.
    Both paths produce identical results.
    """
    cuts = [
        np.unique(np.floor(forest.threshold[forest.feature == index]))
        for index in range(len(URL_FEATURES))
    ]
    n_cells = math.prod(len(thresholds) + 1 for thresholds in cuts)
    if n_cells <= MAX_GRID_CELLS and np.all(
        np.concatenate(cuts) <= _MAX_GRID_SPLIT_VALUE
    ):
        scored_df = _with_grid_probability(df, forest, cuts)
    else:
        predict_proba = _make_cached_predictor(forest)
        score_udf = F.arrow_udf(
            lambda *columns: pa.array(predict_proba(columns)[:, 1]), "double"
        )
        scored_df = df.withColumn("probability", score_udf(*URL_FEATURES))
    return scored_df.selectExpr(
        "*", f"int(probability > {ATTACK_CUTOFF}D) AS prediction"
    )


def _probability_grid(forest: Forest, cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the attack probability per cell. A feature's cut `i` is its cell `i` upper bound."""
    leaves, low, high = forest.leaf_boxes(len(cuts))
    edges = [np.append(thresholds, np.inf) for thresholds in cuts]
    leaf_starts, leaf_stops = (
        np.column_stack(
            [np.searchsorted(e, b, "right") for e, b in zip(edges, bounds.T)]
        ).tolist()
        for bounds in (low, high)
    )
    grid = np.zeros([len(feature_edges) for feature_edges in edges])
    for probability, starts, stops in zip(
        forest.class_shares()[leaves, 1], leaf_starts, leaf_stops
    ):
        grid[tuple(map(slice, starts, stops))] += probability
    return grid / len(forest.roots)


def _with_grid_probability(
    df: DataFrame, forest: Forest, cuts: Sequence[np.ndarray]
) -> DataFrame:
    """Broadcast join the grid on the last four features, then index into it by the first."""
    grid = _probability_grid(forest, cuts)
    cell_exprs = []
    for feature, thresholds in zip(URL_FEATURES, cuts):
        cap = int(thresholds.max(initial=0)) + 1
        cell_by_value = np.searchsorted(thresholds, np.arange(cap + 1)).tolist()
        cell_exprs.append(
            f"from_json('{cell_by_value}', 'array<int>')[least({feature}, {cap})]"
        )
    join_key_expr = " + ".join(
        f"{cell_exprs[axis]} * {math.prod(grid.shape[axis + 1 :])}L"
        for axis in range(1, grid.ndim)
    )
    indices = np.arange(grid[0].size + 1)
    grid_rows = pa.ListArray.from_arrays(
        indices * len(grid), np.moveaxis(grid, 0, -1).ravel()
    )
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"_line_number": indices[:-1], "_line": grid_rows})
    )
    return (
        df.withColumn("_line_number", F.expr(join_key_expr))
        .join(F.broadcast(lookup_df), "_line_number", "left")
        .select(*df.columns, F.expr(f"_line[{cell_exprs[0]}] AS probability"))
    )


def _distinct_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the rows of a count matrix, returning the distinct rows and inverse indices."""
    inverse = np.zeros(len(vectors), dtype=np.int64)
    for column in vectors.T:
        encoded = pa.array(inverse << 32 | column).dictionary_encode()
        inverse = np.asarray(encoded.indices, dtype=np.int64)
    distinct = np.empty((len(encoded.dictionary), vectors.shape[1]), dtype=np.int64)
    distinct[inverse] = vectors
    return distinct, inverse


def _make_cached_predictor(
    forest: Forest,
) -> Callable[[Sequence[pa.Array]], np.ndarray]:
    """Build a class probability predictor for Arrow batches, cached by vector within each task."""
    cache: dict[tuple, list[float]] = {}

    def predict_proba(columns: Sequence[pa.Array]) -> np.ndarray:
        if len(cache) * forest.counts.shape[1] > 2 * _MAX_CACHED_VECTORS:
            cache.clear()
        distinct, inverse = _distinct_vectors(feature_matrix(columns))
        vectors = list(map(tuple, distinct.tolist()))
        uncached = [vector for vector in vectors if vector not in cache]
        cache.update(zip(uncached, forest.probabilities(np.array(uncached)).tolist()))
        return np.array([cache[vector] for vector in vectors])[inverse]

    return predict_proba


def with_most_probable_class(df: DataFrame, forest: Forest) -> DataFrame:
    """Add `predicted_class`, the index of the most probable class, and its `confidence`."""
    predict_proba = _make_cached_predictor(forest)

    def classify(*columns: pa.Array) -> pa.Array:
        probabilities = predict_proba(columns)
        fields = [probabilities.argmax(axis=1), probabilities.max(axis=1)]
        return pa.StructArray.from_arrays(fields, ["predicted_class", "confidence"])

    prediction = F.arrow_udf(classify, "predicted_class bigint, confidence double")(
        *URL_FEATURES
    )
    return df.withColumn("_vote", prediction).select(*df.columns, "_vote.*")


def predict_by_version(df: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Add a `prediction` to each row of feature counts, using the forest for its `model_version`.

    Trees are cogrouped with their rows, so any number of versions can be evaluated in one job.
    """
    n_salts = (
        max_group_size(df, ["model_version"]) // rows_per_task(df.sparkSession) + 1
    )
    salted_df = df.withColumn("_slice", F.pmod(F.hash(*URL_FEATURES), n_salts))
    salted_trees_df = with_class_counts(trees_df).selectExpr(
        "*", f"explode(sequence(0, {n_salts - 1})) _slice"
    )

    def predict(key: tuple, rows: pa.Table, trees: pa.Table) -> pa.Table:
        is_attack = np.zeros(0)
        if rows.num_rows:
            forest = Forest.from_arrow(
                trees.sort_by("tree_id"), len(URL_FEATURES), str(key[0])
            )
            vectors = feature_matrix(rows.select(URL_FEATURES).columns)
            is_attack = forest.probabilities(vectors)[:, 1] > ATTACK_CUTOFF
        return rows.append_column("prediction", pa.array(is_attack.astype(np.int32)))

    keys = ["model_version", "_slice"]
    schema = salted_df.selectExpr("*", "int(NULL) AS prediction").schema
    cogrouped = salted_df.groupBy(*keys).cogroup(salted_trees_df.groupBy(*keys))
    return cogrouped.applyInArrow(predict, schema).drop("_slice")
