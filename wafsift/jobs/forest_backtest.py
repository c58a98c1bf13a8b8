"""Backtest for daily retraining of the traversal forest."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafsift.functions.urls import URL_FEATURES
from wafsift.inputs import Inputs
from wafsift.jobs import DAYS_PER_STEP, JobResult
from wafsift.models.binning import BINS
from wafsift.models.forest import store_trees, list_versions
from wafsift.models.forest_scoring import predict_by_version
from wafsift.models.forest_training import Histogram, grow_forests
from wafsift.models.tree_growth import ForestParameters
from wafsift.operators.evaluation import outcome_counts
from wafsift.operators.training_set import daily_feature_counts
from wafsift.sources.schemas import SCHEMAS
from wafsift.sources.tables import Table
from wafsift.sources.workspace import materialize, create_local_dataframe

TRAINING_DAYS = 5


def _get_backtest_days(counts_df: DataFrame) -> DataFrame:
    """Return row counts for days that have labelled logs and both classes in their training set."""

    def count_rows(split: str, label: int) -> Column:
        return F.expr(f"sum(if(split = '{split}' AND dir_trav = {label}, n_rows, 0))")

    return (
        counts_df.groupBy("log_date", "model_version")
        .agg(
            count_rows("train", 1).alias("train_attacks"),
            count_rows("train", 0).alias("train_benign"),
            count_rows("test", 1).alias("test_attacks"),
            count_rows("test", 0).alias("test_benign"),
        )
        .filter(
            "train_attacks > 0 AND train_benign > 0 AND test_attacks + test_benign > 0"
        )
    )


def _train_forests(
    counts_df: DataFrame,
    versions: Sequence[str],
    parameters: ForestParameters,
    bins: int,
) -> DataFrame:
    """Train one forest per version in a single job and return their trees."""
    versions_array = F.lit(list(versions))
    forest_index = (F.array_position(versions_array, F.col("model_version")) - 1).cast(
        "int"
    )
    examples_df = counts_df.filter("split = 'train'").select(
        forest_index.alias("forest_no"),
        *URL_FEATURES,
        F.col("dir_trav").alias("label"),
        "n_rows",
    )
    histogram = Histogram(examples_df.filter("forest_no >= 0"), bins)
    trees_df = grow_forests(histogram, len(versions), parameters)
    return trees_df.withColumn("model_version", versions_array[F.col("forest_no")])


def _load_stored_trees(store: Table) -> DataFrame:
    return (
        store.read()
        if store.exists()
        else create_local_dataframe(store.spark, [], SCHEMAS["forest_trees"])
    )


def backtest_daily_training(
    inputs: Inputs,
    output: str,
    parameters: ForestParameters = ForestParameters(),
    days_per_step: int = DAYS_PER_STEP,
    bins: int = BINS,
) -> JobResult:
    """For each day, fit a forest on the previous five days and test it on that day's labelled logs.

    Each forest is saved to `<output>/daily_forest_trees`, versioned by its day's midnight
    timestamp. Each step trains and commits `days_per_step` forests, and a restart trains only the
    missing ones. False positives are also counted by distinct path, since a single popular path
    can account for most of them.
    """
    version = F.expr("replace(string(log_date), '-') || '_000000'")
    counts_df = daily_feature_counts(inputs.logs(), TRAINING_DAYS)
    counts_df = materialize(counts_df.withColumn("model_version", version))
    days_df = _get_backtest_days(counts_df)

    store = Table(inputs.spark, f"{output}/daily_forest_trees")
    missing_versions = list_versions(
        days_df.join(_load_stored_trees(store), "model_version", "left_anti")
    )
    for versions in batched(missing_versions, days_per_step):
        store_trees(store, _train_forests(counts_df, versions, parameters, bins))

    test_df = counts_df.filter("split = 'test'").join(
        days_df, "model_version", "left_semi"
    )
    metrics_df = (
        predict_by_version(test_df, _load_stored_trees(store))
        .groupBy("model_version")
        .agg(
            *outcome_counts("dir_trav", "prediction", "n_rows"),
            F.expr("sum((1 - dir_trav) * n_paths) AS test_benign_paths"),
            F.expr(
                "sum((1 - dir_trav) * prediction * n_paths) AS false_positive_paths"
            ),
        )
        .drop("false_negatives", "true_negatives")
    )
    return JobResult(
        days_df.join(metrics_df, "model_version").drop("model_version"),
        {"trained": missing_versions},
    )
