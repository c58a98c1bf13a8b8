"""Scoring, evaluating, explaining and training the directory traversal random forest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wafsift.functions.predicates import has_timestamp, is_rule_hit
from wafsift.functions.urls import URL_FEATURES
from wafsift.inputs import Inputs
from wafsift.jobs import forest_training as jobs
from wafsift.jobs.forest_backtest import backtest_daily_training
from wafsift.models.forest import feature_importance, list_versions
from wafsift.models.forest_scoring import predict_by_version, with_forest_scores
from wafsift.models.forest_training import Histogram, tune_forest
from wafsift.models.shapley import (
    EXPLANATION_COLUMNS,
    explain_vectors,
    shapley_summary,
    with_shapley_values,
)
from wafsift.operators.evaluation import (
    accuracy,
    classification_report,
    confusion_matrix,
    outcome_counts,
    with_precision_and_recall,
)
from wafsift.operators.training_set import (
    feature_counts,
    labelled_logs,
    training_set,
    with_url_features,
)
from wafsift.plans import DEFAULT_AS_OF, Data
from wafsift.sources.csv import read_csv
from wafsift.sources.workspace import materialize, new_folder


def _labelled_counts(inputs: Inputs) -> DataFrame:
    return feature_counts(training_set(inputs.logs()), "dir_trav")


def _evaluate_latest_forest(inputs: Inputs) -> DataFrame:
    scored = with_forest_scores(_labelled_counts(inputs), inputs.forest())
    return scored.agg(*outcome_counts("dir_trav", "prediction", "n_rows"))


def forest_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Predict each log's attack probability with the latest saved forest."""
    inputs = Inputs.of(spark, data)
    forest = inputs.forest()
    return with_forest_scores(with_url_features(inputs.logs()), forest).select(
        "log_id",
        F.lit(forest.version).alias("model_version"),
        "probability",
        "prediction",
    )


def forest_confusion_matrix(spark: SparkSession, data: Data) -> DataFrame:
    """Return the confusion matrix of the latest saved forest."""
    return confusion_matrix(_evaluate_latest_forest(Inputs.of(spark, data)))


def forest_classification_report(spark: SparkSession, data: Data) -> DataFrame:
    """Return the precision, recall, F1 and accuracy of the latest saved forest."""
    return classification_report(_evaluate_latest_forest(Inputs.of(spark, data)))


def forest_feature_importance(spark: SparkSession, data: Data) -> DataFrame:
    """Rank the URL features by impurity-based importance for each saved forest."""
    return feature_importance(Inputs.of(spark, data).table("forest_trees"))


def forest_shapley_values(spark: SparkSession, data: Data) -> DataFrame:
    """Compute per-feature Shapley values for each labelled log's attack probability."""
    inputs = Inputs.of(spark, data)
    labelled = materialize(training_set(inputs.logs()).select("log_id", *URL_FEATURES))
    explained = with_shapley_values(labelled, labelled, inputs.forest())
    return explained.select("log_id", *EXPLANATION_COLUMNS)


def forest_shapley_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Rank the URL features by mean absolute Shapley value, with signed means per class."""
    inputs = Inputs.of(spark, data)
    counts = materialize(_labelled_counts(inputs))
    summary = shapley_summary(explain_vectors(counts, counts, inputs.forest()))
    return summary.drop("mean_shap", "base_value", "mean_probability")


def forest_version_comparison(spark: SparkSession, data: Data) -> DataFrame:
    """Evaluate every saved forest on the same labelled logs and compare it with the latest."""
    inputs = Inputs.of(spark, data)
    trees = inputs.table("forest_trees")
    versions = F.lit(list_versions(trees)).cast("array<string>")
    counts_by_version = materialize(_labelled_counts(inputs)).withColumn(
        "model_version", F.explode(versions)
    )
    example_window = Window.partitionBy(*URL_FEATURES, "dir_trav")
    predictions = predict_by_version(counts_by_version, trees).withColumn(
        "newest_prediction",
        F.max_by("prediction", "model_version").over(example_window),
    )
    # Add placeholder rows so that every version appears even when there are no labelled logs.
    outcomes = (
        predictions.unionByName(trees.select("model_version"), allowMissingColumns=True)
        .groupBy("model_version")
        .agg(
            *outcome_counts("dir_trav", "prediction", "n_rows"),
            F.expr("sum(if(prediction != newest_prediction, n_rows, 0)) AS n_changed"),
        )
    )
    return outcomes.select(
        *outcomes.drop("n_changed").columns,
        accuracy().alias("accuracy"),
        "n_changed",
        (F.col("model_version") == F.array_max(versions)).alias("is_newest"),
    )


def rule_forest_comparison(spark: SparkSession, data: Data) -> DataFrame:
    """Evaluate the rule, the forest and their logical OR against the firewall's labels by day."""
    inputs = Inputs.of(spark, data)
    labelled = labelled_logs(inputs.logs().filter(has_timestamp()))
    logs = labelled.withColumn("rule", is_rule_hit().cast("int"))
    counts = feature_counts(with_url_features(logs), "log_date", "dir_trav", "rule")
    predictions = with_forest_scores(counts, inputs.forest()).selectExpr(
        "*",
        """stack(3, 'rule', rule, 'forest', prediction, 'either', greatest(rule, prediction))
           AS (detector, verdict)""",
    )
    grouped = predictions.groupBy("log_date", "detector")
    return with_precision_and_recall(
        grouped.agg(*outcome_counts("dir_trav", "verdict", "n_rows"))
    )


def traversal_training_job(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Tune, train and save a forest; return recent logs with their label, split and prediction."""
    output = output or new_folder(spark, "traversal-training")
    return jobs.train_traversal_classifier(Inputs.of(spark, data), as_of, output).rows


def trained_forest_explanation(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Train a forest and return its Shapley summary report for the held-out logs."""
    output = output or new_folder(spark, "traversal-training")
    _, summary = jobs.train_traversal_classifier(Inputs.of(spark, data), as_of, output)
    report_path = f"{output}/reports/{summary['model_version']}/shapley_summary"
    return read_csv(spark, report_path, jobs.SHAPLEY_SUMMARY_SCHEMA).drop(
        "model_version"
    )


def forest_train(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Train a forest with default parameters on the full training set and predict on that set."""
    return jobs.train_forest(
        Inputs.of(spark, data), output or new_folder(spark, "forest")
    ).rows


def forest_tune(spark: SparkSession, data: Data) -> DataFrame:
    """Tune the forest's hyperparameters with cross-validation and return all trials."""
    split = jobs.split_training_set(training_set(Inputs.of(spark, data).logs()))
    _, trials = tune_forest(Histogram(jobs.build_training_examples(split)))
    return trials


def forest_daily_retrain(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Backtest a forest that is retrained each day on the previous five days."""
    output = output or new_folder(spark, "daily-forests")
    return backtest_daily_training(Inputs.of(spark, data), output).rows


def attack_type_forest(spark: SparkSession, data: Data) -> DataFrame:
    """Predict each labelled log's attack type with a multiclass forest over all named types."""
    return jobs.classify_attack_types(Inputs.of(spark, data).logs())
