"""Training and tuning random forests on the URL features.

Training takes *examples*: distinct feature vectors with a `label` and a sample weight, `n_rows`.
Spark aggregates them into a weighted histogram whose size is bounded by the number of bins.
Forests, folds and trees are then distributed across tasks, so a whole hyperparameter search runs
as a single Spark stage. Each tree is seeded by its index, so a task can use smaller batches of
trees for a large histogram without changing the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, product
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.functions.urls import URL_FEATURES
from wafsift.models.binning import BINS, FeatureBins
from wafsift.models.forest import check_forest_size
from wafsift.models.forest_scoring import ATTACK_CUTOFF, feature_matrix
from wafsift.models.search import latin_hypercube, scale_to_int_range
from wafsift.models.tree_growth import Cells, ForestParameters, grow_trees
from wafsift.models.trees import TREE_SCHEMA, Forest
from wafsift.models.versions import ModelError
from wafsift.operators.sampling import FOLDS
from wafsift.session import SEED, rows_per_task
from wafsift.sources.workspace import (
    materialize,
    materialize_with_metrics,
    create_local_dataframe,
)

# Search space: the number of trials and each hyperparameter's (min, max) range.
TRIALS = 32
N_TREES = (50, 300)
MAX_DEPTH = (3, 20)
MIN_LEAF = (1, 20)
MIN_SPLIT = (2, 20)
FEATURE_FRACTION = (0.1, 1.0)

_TREES_PER_TASK = 16

# Trials vary widely in cost, so run several waves of tasks to balance the load.
_TASKS_PER_CORE = 6

_FitSpec = tuple[ForestParameters, int]


class Histogram:
    """A materialized histogram (`cells`) of examples, reusable across searches and fits.

    If the examples have a `forest_no` column, each forest is binned independently.
    """

    def __init__(self, examples_df: DataFrame, bins: int = BINS):
        if "forest_no" not in examples_df.columns:
            examples_df = examples_df.withColumn("forest_no", F.lit(0))
        examples_df = materialize(examples_df)
        self.bins = FeatureBins(examples_df, bins)
        self.cells, metrics = materialize_with_metrics(
            self.bins.histogram(examples_df), n=F.sum("n_rows")
        )
        if not metrics["n"]:
            raise ModelError("there are no rows to train on")
        self.n_rows = metrics["n"]


def _apply_per_task(
    cells_df: DataFrame,
    task_ids_expr: str,
    n_tasks: int,
    task_fn: Callable,
    schema: str,
) -> DataFrame:
    """Replicate each cell to the tasks in `task_ids_expr` and run `task_fn(task_id, cells)`."""

    def run_task(key: tuple, task_cells: pa.Table) -> pa.Table:
        return task_fn(key[0].as_py(), task_cells)

    n_partitions = min(
        n_tasks, _TASKS_PER_CORE * cells_df.sparkSession.sparkContext.defaultParallelism
    )
    replicated_df = cells_df.selectExpr("*", f"explode({task_ids_expr}) AS task")
    return (
        replicated_df.repartitionById(n_partitions, "task")
        .groupBy("task")
        .applyInArrow(run_task, schema)
    )


def _cells_from_arrow(cells: pa.Table, n_classes: int) -> Cells:
    labels, n_rows = (
        np.asarray(cells[name], dtype=np.int64) for name in ("label", "n_rows")
    )
    return Cells(
        feature_matrix(cells.select(URL_FEATURES).columns), labels, n_rows, n_classes
    )


def _grow_in_batches(
    cells: Cells,
    parameters: ForestParameters,
    seed: int,
    tree_indices: range,
    task_rows: int,
) -> Iterator[Forest]:
    """Grow the given trees in batches, limiting trees * cells * classes to about `task_rows`."""
    batch_size = task_rows // (len(cells.codes) * cells.n_classes)
    for batch in batched(tree_indices, min(max(batch_size, 1), _TREES_PER_TASK)):
        yield grow_trees(
            cells, parameters, [np.random.default_rng([seed, i]) for i in batch]
        )


def grow_forests(
    histogram: Histogram,
    n_forests: int,
    parameters: ForestParameters = ForestParameters(),
    n_classes: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Grow a forest for each zero-based `forest_no` in the histogram.

    Returns rows of `TREE_SCHEMA` with their `forest_no` and a unique `tree_id`.
    """
    n_groups = math.ceil(parameters.n_trees / _TREES_PER_TASK)
    task_rows = rows_per_task(histogram.cells.sparkSession)

    def grow_group(task_id: int, cells: pa.Table) -> pa.Table:
        forest_no, group = divmod(task_id, n_groups)
        tree_indices = range(group, parameters.n_trees, n_groups)
        batches = _grow_in_batches(
            _cells_from_arrow(cells, n_classes),
            parameters,
            seed,
            tree_indices,
            task_rows,
        )
        trees = pa.concat_tables(batch.to_arrow() for batch in batches)
        return trees.append_column(
            "tree_id", [forest_no * parameters.n_trees + np.array(tree_indices)]
        )

    task_ids_expr = (
        f"sequence(forest_no * {n_groups}, forest_no * {n_groups} + {n_groups - 1})"
    )
    schema = f"{TREE_SCHEMA}, tree_id bigint"
    trees_df = _apply_per_task(
        histogram.cells, task_ids_expr, n_forests * n_groups, grow_group, schema
    )
    forests_df = trees_df.selectExpr(
        "*", f"int(tree_id div {parameters.n_trees}) AS forest_no"
    )
    return histogram.bins.with_feature_values(forests_df)


def fit_forest(
    histogram: Histogram,
    parameters: ForestParameters = ForestParameters(),
    n_classes: int = 2,
    seed: int = SEED,
) -> Forest:
    """Fit one forest. The result is deterministic across clusters and Spark configurations."""
    forest_df = grow_forests(histogram, 1, parameters, n_classes, seed)
    trees_df, metrics = materialize_with_metrics(
        forest_df, nodes=F.sum(F.size("split_feature"))
    )
    check_forest_size(metrics["nodes"], n_classes)
    return Forest.from_arrow(trees_df.toArrow().sort_by("tree_id"), len(URL_FEATURES))


def draw_candidates(trials: int = TRIALS, seed: int = SEED) -> list[ForestParameters]:
    """Draw hyperparameter candidates by Latin hypercube sampling to cover each range evenly."""
    min_fraction, max_fraction = FEATURE_FRACTION
    return [
        ForestParameters(
            n_trees=scale_to_int_range(trees, N_TREES),
            max_depth=scale_to_int_range(depth, MAX_DEPTH),
            min_leaf=scale_to_int_range(leaf, MIN_LEAF),
            min_split=scale_to_int_range(split, MIN_SPLIT),
            feature_share=min_fraction + fraction * (max_fraction - min_fraction),
        )
        for trees, depth, leaf, split, fraction in latin_hypercube(trials, 5, seed)
    ]


def _evaluate_folds(
    cells_df: DataFrame, fit_specs: Sequence[_FitSpec], seed: int
) -> list[float]:
    """Return the validation accuracy for each (parameters, fold), training on the other folds."""
    task_rows = rows_per_task(cells_df.sparkSession)

    def evaluate_fold(task_id: int, cells: pa.Table) -> pa.Table:
        parameters, fold = fit_specs[task_id]
        in_fold = np.asarray(cells["fold"]) == fold
        if in_fold.all() or not in_fold.any():
            return pa.table({"task": [task_id], "accuracy": [0.0]})
        validation_cells = cells.filter(in_fold)
        train_cells = _cells_from_arrow(cells.filter(~in_fold), 2)
        vectors = feature_matrix(validation_cells.select(URL_FEATURES).columns)
        votes = np.zeros((len(vectors), 2))
        for trees in _grow_in_batches(
            train_cells, parameters, seed, range(parameters.n_trees), task_rows
        ):
            trees.add_votes(vectors, votes)
        is_attack = votes[:, 1] / parameters.n_trees > ATTACK_CUTOFF
        is_correct = is_attack == np.asarray(validation_cells["label"])
        accuracy = np.average(
            is_correct, weights=np.asarray(validation_cells["n_rows"])
        )
        return pa.table({"task": [task_id], "accuracy": [accuracy]})

    task_ids_expr = f"sequence(0, {len(fit_specs) - 1})"
    results_df = _apply_per_task(
        cells_df,
        task_ids_expr,
        len(fit_specs),
        evaluate_fold,
        "task bigint, accuracy double",
    )
    return [accuracy for _, accuracy in sorted(results_df.collect())]


def tune_forest(
    histogram: Histogram, trials: int = TRIALS, seed: int = SEED
) -> tuple[ForestParameters, DataFrame]:
    """Cross-validate candidates on examples with binary labels and a `fold` column.

    Returns the candidate with the highest mean accuracy (the first, if several tie) and a report
    with one row per trial. All folds share the same bins, which are computed without labels.
    """
    candidates = draw_candidates(trials, seed)
    fit_specs = list(product(candidates, range(FOLDS)))
    accuracies = list(batched(_evaluate_folds(histogram.cells, fit_specs, seed), FOLDS))
    means = [sum(fold_scores) / FOLDS for fold_scores in accuracies]
    best_idx = means.index(max(means))
    get_params = attrgetter(
        "n_trees", "max_depth", "min_leaf", "min_split", "feature_share"
    )
    report = [
        (
            i + 1,
            histogram.n_rows,
            *get_params(candidates[i]),
            *accuracies[i],
            means[i],
            i == best_idx,
        )
        for i in range(trials)
    ]
    columns = [
        "trial int, n_rows bigint",
        "n_trees int, max_depth int, min_leaf int, min_split int, feature_share double",
        *(f"accuracy_{fold + 1} double" for fold in range(FOLDS)),
        "mean_accuracy double, is_best boolean",
    ]
    return candidates[best_idx], create_local_dataframe(
        histogram.cells.sparkSession, report, ", ".join(columns)
    )
