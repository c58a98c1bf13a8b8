"""Exact Shapley values of a forest's attack probability against a background dataset of any size.

The value of a feature coalition is the mean probability over the background after those features
are replaced by the explained row's values. No cross join with the background is needed. Each leaf
is an axis-aligned box in feature space, so a vector reduces to a *pattern* per leaf: a bitmask of
which of its five features are within the leaf's bounds. One pass counts each leaf's 32 patterns
over the background. A second pass looks up the contributions for each vector and leaf by pattern.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.functions.urls import URL_FEATURES
from wafsift.models.forest_scoring import feature_matrix, with_forest_scores
from wafsift.models.partition_sums import sum_over_batches
from wafsift.models.trees import Forest
from wafsift.operators.lookup import Lookup
from wafsift.operators.training_set import feature_counts
from wafsift.sources.workspace import materialize_with_metrics

SHAPLEY_COLUMNS = tuple(f"shap_{feature}" for feature in URL_FEATURES)
_SUMMED_COLUMNS = ("base_value", *SHAPLEY_COLUMNS)
EXPLANATION_COLUMNS = ("probability", *_SUMMED_COLUMNS)

# Shapley values are additive over leaves, so a large forest is processed in several passes. Each
# pass sends at most 32 MB of pattern counts to its tasks.
LEAVES_PER_PASS = 125_000

_N_FEATURES = len(URL_FEATURES)
_N_PATTERNS = 2**_N_FEATURES
_LEAF_BLOCK_SIZE = 128
_COMPARISONS_PER_TASK = 20_000_000


def _leaf_bounds(forest: Forest) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return exclusive lower bounds, upper bounds and probability contributions of nonzero leaves."""
    leaves, low, high = forest.leaf_boxes(_N_FEATURES)
    leaf_values = forest.class_shares()[leaves, 1] / len(forest.roots)
    return low[leaf_values > 0], high[leaf_values > 0], leaf_values[leaf_values > 0]


def _iter_leaf_patterns(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray
) -> Iterator[tuple]:
    """Yield each leaf block's slice and the index `32 * leaf + pattern` per vector and leaf."""
    columns = [np.unique(column, return_inverse=True) for column in vectors.T]
    for start in range(0, len(low), _LEAF_BLOCK_SIZE):
        block = slice(start, start + _LEAF_BLOCK_SIZE)
        pattern = 0
        for feature, (values, inverse) in enumerate(columns):
            in_bounds = (values[:, None] > low[block, feature]) & (
                values[:, None] <= high[block, feature]
            )
            pattern = pattern | (in_bounds.astype(np.uint8) << feature)[inverse]
        yield block, pattern + _N_PATTERNS * np.arange(pattern.shape[1])


def _shapley_weights() -> np.ndarray:
    """Return the Shapley weights of a leaf's value by background pattern, row pattern and feature.

    A hybrid row reaches the leaf only if the coalition includes every feature that is out of bounds
    in the background row and excludes every feature that is out of bounds in the explained row.
    Required features get positive weights and excluded features get negative weights.
    """
    weights = np.zeros((_N_PATTERNS, _N_PATTERNS, _N_FEATURES))
    for background_pattern, row_pattern in product(range(_N_PATTERNS), repeat=2):
        if background_pattern | row_pattern != _N_PATTERNS - 1:
            continue
        required = [f for f in range(_N_FEATURES) if not background_pattern >> f & 1]
        excluded = [f for f in range(_N_FEATURES) if not row_pattern >> f & 1]
        ordering_prob = (
            factorial(len(required))
            * factorial(len(excluded))
            / factorial(len(required + excluded))
        )
        weights[background_pattern, row_pattern, required] = ordering_prob / max(
            len(required), 1
        )
        weights[background_pattern, row_pattern, excluded] = -ordering_prob / max(
            len(excluded), 1
        )
    return weights


def _repartition_by_cost(df: DataFrame, n_leaves: int) -> tuple[DataFrame, int]:
    """Repartition vectors by compute cost, which their size in bytes does not reflect."""
    df, metrics = materialize_with_metrics(df, vectors=F.count("*"))
    n_partitions = metrics["vectors"] * n_leaves // _COMPARISONS_PER_TASK + 1
    return df.repartition(n_partitions, *URL_FEATURES), n_partitions


def _pattern_frequencies(
    background_df: DataFrame, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the fraction of background rows with each pattern, per leaf."""
    n_leaves = len(low)

    def count_patterns(batch: pa.RecordBatch) -> list[np.ndarray]:
        vectors = feature_matrix(batch.select(URL_FEATURES).columns)
        n_rows = np.asarray(batch["n_rows"], dtype=float)
        counts = np.zeros((n_leaves, _N_PATTERNS))
        for block, flat_idx in _iter_leaf_patterns(vectors, low, high):
            block_counts = np.bincount(
                flat_idx.ravel(),
                np.repeat(n_rows, flat_idx.shape[1]),
                counts[block].size,
            )
            counts[block] = block_counts.reshape(-1, _N_PATTERNS)
        return [counts, n_rows.sum()]

    partitioned_df, n_partitions = _repartition_by_cost(
        background_df.select(*URL_FEATURES, "n_rows"), n_leaves
    )
    fan_in = max(4 * LEAVES_PER_PASS // (n_leaves + 1), 2)
    sums = sum_over_batches(partitioned_df, count_patterns, n_partitions, fan_in)
    return np.zeros((n_leaves, _N_PATTERNS)) if sums is None else sums[0] / sums[1]


def explain_vectors(
    vectors: DataFrame, background_df: DataFrame, forest: Forest
) -> DataFrame:
    """Add the `EXPLANATION_COLUMNS` to feature vectors; `background_df` holds feature counts.

    `base_value` plus the five Shapley values equals `probability`.
    """
    low, high, leaf_values = _leaf_bounds(forest)
    explained_df = vectors.withColumns(dict.fromkeys(_SUMMED_COLUMNS, F.lit(0.0)))
    for start in range(0, len(leaf_values), LEAVES_PER_PASS):
        leaves = slice(start, start + LEAVES_PER_PASS)
        explained_df = _add_leaf_contributions(
            explained_df, background_df, low[leaves], high[leaves], leaf_values[leaves]
        )
    return with_forest_scores(explained_df, forest).select(
        *vectors.columns, *EXPLANATION_COLUMNS
    )


def _add_leaf_contributions(
    vectors: DataFrame,
    background_df: DataFrame,
    low: np.ndarray,
    high: np.ndarray,
    leaf_values: np.ndarray,
) -> DataFrame:
    """Add the given leaves' contributions to `base_value` and the Shapley values."""
    weighted_values = (
        _pattern_frequencies(background_df, low, high) * leaf_values[:, None]
    )
    shap_weights = _shapley_weights()

    def compute_contributions(*columns: pa.Array) -> pa.Array:
        matrix = feature_matrix(columns)
        shap_values = np.zeros((_N_FEATURES, len(matrix)))
        for block, flat_idx in _iter_leaf_patterns(matrix, low, high):
            for feature in range(_N_FEATURES):
                contributions = weighted_values[block] @ shap_weights[:, :, feature]
                shap_values[feature] += contributions.take(flat_idx).sum(axis=1)
        base_value = np.full(len(matrix), weighted_values[:, -1].sum())
        return pa.StructArray.from_arrays([base_value, *shap_values], _SUMMED_COLUMNS)

    shap_udf = F.arrow_udf(
        compute_contributions, ", ".join(f"{name} double" for name in _SUMMED_COLUMNS)
    )
    partitioned_df, _ = _repartition_by_cost(vectors, len(leaf_values))
    totals = {name: F.expr(f"{name} + _added.{name}") for name in _SUMMED_COLUMNS}
    return (
        partitioned_df.withColumn("_added", shap_udf(*URL_FEATURES))
        .withColumns(totals)
        .drop("_added")
    )


def with_shapley_values(
    df: DataFrame, background_df: DataFrame, forest: Forest
) -> DataFrame:
    """Add Shapley values to `df` relative to `background_df`; both must have the URL features."""
    distinct_df = df.select(*URL_FEATURES).distinct()
    explained_df = explain_vectors(distinct_df, feature_counts(background_df), forest)
    return Lookup(explained_df).join(df, URL_FEATURES)


def shapley_summary(explained_df: DataFrame) -> DataFrame:
    """Rank features by mean absolute Shapley value, given explained feature counts with `dir_trav`.

    `base_value` plus the five values of `mean_shap` equals `mean_probability`.
    """

    def build_weighted_mean(value: str, condition: str) -> str:
        return (
            f"try_divide(sum(n_rows * {value}) FILTER (WHERE {condition}),"
            f" sum(n_rows) FILTER (WHERE {condition}))"
        )

    feature_structs = ", ".join(
        f"""struct('{feature}' AS feature, {build_weighted_mean(f"abs({column})", "true")} AS mean_abs_shap,
                   {build_weighted_mean(column, "dir_trav = 1")} AS mean_shap_attack,
                   {build_weighted_mean(column, "dir_trav = 0")} AS mean_shap_benign,
                   {build_weighted_mean(column, "true")} AS mean_shap, max(base_value) AS base_value,
                   {build_weighted_mean("probability", "true")} AS mean_probability)"""
        for feature, column in zip(URL_FEATURES, SHAPLEY_COLUMNS)
    )
    ranking_expr = "sort_array(transform(features, f -> struct(-f.mean_abs_shap AS rank, f AS line)))"
    return (
        explained_df.selectExpr(f"array({feature_structs}) AS features")
        .selectExpr(f"posexplode({ranking_expr})")
        .selectExpr("col.line.*", "pos + 1 AS shap_rank")
    )
