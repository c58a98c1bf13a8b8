"""URL forest training jobs. Model versions are saved to `<output>/forest_trees`."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wafsift.concurrency import run_concurrently
from wafsift.functions.predicates import is_attack, is_benign
from wafsift.functions.urls import URL_FEATURES
from wafsift.inputs import Inputs
from wafsift.jobs import JobResult
from wafsift.models.binning import BINS
from wafsift.models.forest import feature_importance, load_forest, save_forest
from wafsift.models.forest_scoring import with_forest_scores, with_most_probable_class
from wafsift.models.forest_training import TRIALS, Histogram, fit_forest, tune_forest
from wafsift.models.shapley import (
    EXPLANATION_COLUMNS,
    shapley_summary,
    with_shapley_values,
)
from wafsift.models.tree_growth import ForestParameters
from wafsift.models.trees import Forest
from wafsift.models.versions import ModelError
from wafsift.operators.evaluation import (
    accuracy,
    classification_report,
    confusion_matrix,
    outcome_counts,
)
from wafsift.operators.lookup import Lookup
from wafsift.operators.ordering import with_running_total
from wafsift.operators.sampling import stratified_split
from wafsift.operators.time_ranges import TRAINING_ATTACKS, TRAINING_BENIGN
from wafsift.operators.training_set import (
    attack_paths,
    attack_type_examples,
    feature_counts,
    stage_counts,
    training_set,
)
from wafsift.sources import files
from wafsift.sources.csv import write_csv
from wafsift.sources.tables import Table
from wafsift.sources.workspace import materialize, materialize_with_metrics

SHAPLEY_SUMMARY_SCHEMA = """
    model_version string, feature string, n_train bigint, n_test bigint,
    mean_abs_shap double, mean_shap double, shap_rank int,
    importance double, base_value double, mean_probability double"""

_LABELLED_COLUMNS = ("log_id", "ts", "url_path", "dir_trav")
_LABELLED_EXPORTS = {"attacks": "dir_trav = 1", "benign": "dir_trav = 0"}


def get_forest_store(inputs: Inputs, output: str) -> Table:
    """Return the model table under `output`, usable as detection's `forest_trees` input."""
    return Table(inputs.spark, f"{output}/forest_trees")


def split_training_set(labelled_df: DataFrame) -> DataFrame:
    """Select IDs, labels and features, and assign a stratified `split` and `fold` to each row."""
    return stratified_split(
        labelled_df.select("log_id", "dir_trav", *URL_FEATURES), ["log_id"], "dir_trav"
    )


def build_training_examples(split: DataFrame) -> DataFrame:
    """Count the feature vectors in the "train" split by label and fold, excluding test rows."""
    train_df = split.filter("split = 'train'").withColumnRenamed("dir_trav", "label")
    return feature_counts(train_df, "label", "fold")


def export_labelled_logs(inputs: Inputs, output: str) -> JobResult:
    """Write attacks and deduplicated benign logs to separate CSV tables, and read them back."""
    labelled_df = training_set(inputs.logs()).select(*_LABELLED_COLUMNS)
    tables = {}
    for name, condition in _LABELLED_EXPORTS.items():
        tables[name] = Table(inputs.spark, f"{output}/{name}", file_format="csv")
        tables[name].replace(labelled_df.filter(condition))
    output_paths = {name: table.paths() for name, table in tables.items()}
    return JobResult(
        tables["attacks"].read().union(tables["benign"].read()), output_paths
    )


def _write_explanations(
    split: DataFrame, forest: Forest, trees: DataFrame, folder: str
) -> None:
    """Write Shapley values for each test row, and a summary per feature.

    The training rows serve as the background dataset.
    """
    train_df = split.filter("split = 'train'")
    test_df = split.filter("split = 'test'")
    explained_df = with_shapley_values(
        test_df.select("log_id", "dir_trav", *URL_FEATURES), train_df, forest
    )
    split_sizes_df = split.selectExpr(
        "count_if(split = 'train') n_train", "count_if(split = 'test') n_test"
    )
    summary_df = (
        shapley_summary(explained_df.withColumn("n_rows", F.lit(1)))
        .join(feature_importance(trees), "feature")
        .withColumns(
            {
                name: F.lit(size)
                for name, size in split_sizes_df.first().asDict().items()
            }
        )
        .select(StructType.fromDDL(SHAPLEY_SUMMARY_SCHEMA).names)
    )
    shapley_df = explained_df.select("log_id", *EXPLANATION_COLUMNS)
    run_concurrently(
        split.sparkSession,
        partial(write_csv, shapley_df, f"{folder}/shapley_values"),
        partial(write_csv, summary_df, f"{folder}/shapley_summary"),
    )


def train_traversal_classifier(
    inputs: Inputs, as_of: datetime, output: str, trials: int = TRIALS, bins: int = BINS
) -> JobResult:
    """Label recent logs, tune and save a forest, then evaluate and explain it on held-out rows.

    Attacks come from the five days before `as_of`, and benign logs from the hour before it. Reports
    and labelled logs are written to `<output>/reports/<version>`; `summary.json` is written last.
    """
    spark, all_logs_df = inputs.spark, inputs.logs()
    attacks_df = TRAINING_ATTACKS.select(all_logs_df, as_of).filter(is_attack())
    logs_df = attacks_df.union(
        TRAINING_BENIGN.select(all_logs_df, as_of).filter(is_benign())
    )
    labelled_df, metrics = materialize_with_metrics(
        training_set(logs_df), labels=F.collect_set("dir_trav")
    )
    if len(metrics["labels"]) < 2:
        raise ModelError(f"training needs both attacks and benign logs before {as_of}")

    split_df = split_training_set(labelled_df)
    histogram = Histogram(build_training_examples(split_df), bins)
    best_params, trials_df = tune_forest(histogram, trials)
    forest = fit_forest(histogram, best_params)
    store = get_forest_store(inputs, output)
    version = save_forest(store, forest)

    reloaded_scores_df = with_forest_scores(split_df, load_forest(store.read()))
    reloaded_scores_df = reloaded_scores_df.drop("probability").withColumnRenamed(
        "prediction", "reloaded_prediction"
    )
    scored_df = materialize(with_forest_scores(reloaded_scores_df, forest))
    outcomes_df = materialize(
        scored_df.filter("split = 'test'").agg(
            *outcome_counts("dir_trav", "prediction")
        )
    )
    trees_df = store.read().filter(F.col("model_version") == version)
    export_df = labelled_df.select(*_LABELLED_COLUMNS)
    reports = {
        **{
            name: export_df.filter(condition)
            for name, condition in _LABELLED_EXPORTS.items()
        },
        "attack_paths": attack_paths(attacks_df),
        "trials": trials_df.coalesce(1),
        "classification_report": classification_report(outcomes_df),
        "confusion_matrix": confusion_matrix(outcomes_df),
        "feature_importance": feature_importance(trees_df),
    }
    report_dir = f"{output}/reports/{version}"
    row_counts, *_ = run_concurrently(
        spark,
        stage_counts(logs_df).collect,
        partial(_write_explanations, scored_df, forest, trees_df, report_dir),
        *(
            partial(write_csv, report_df, f"{report_dir}/{name}")
            for name, report_df in reports.items()
        ),
    )
    summary = {
        "model_version": version,
        "best_parameters": asdict(best_params),
        "test_accuracy": outcomes_df.select(accuracy()).first()[0],
        "row_counts": dict(row_counts),
    }
    files.write_json(spark, f"{report_dir}/summary.json", summary)
    columns = [
        "log_id",
        "dir_trav",
        "split",
        "probability",
        "prediction",
        "reloaded_prediction",
    ]
    return JobResult(scored_df.select(*columns), summary)


def train_forest(
    inputs: Inputs,
    output: str,
    parameters: ForestParameters = ForestParameters(),
    bins: int = BINS,
) -> JobResult:
    """Train a forest with fixed hyperparameters on all logs, and predict with the saved model."""
    split_df = split_training_set(training_set(inputs.logs()))
    store = get_forest_store(inputs, output)
    version = save_forest(
        store,
        fit_forest(Histogram(build_training_examples(split_df), bins), parameters),
    )
    scored_df = with_forest_scores(split_df, load_forest(store.read()))
    result_df = scored_df.select(
        "log_id", "dir_trav", "split", "probability", "prediction"
    )
    return JobResult(result_df, {"model_version": version})


def classify_attack_types(
    logs_df: DataFrame,
    parameters: ForestParameters = ForestParameters(),
    bins: int = BINS,
) -> DataFrame:
    """Fit a multiclass forest on named attack types and benign traffic, and classify every log."""
    split_df = stratified_split(attack_type_examples(logs_df), ["log_id"], "label")
    counts_df = materialize(feature_counts(split_df.filter("split = 'train'"), "label"))
    labels_df = counts_df.selectExpr("label AS name").distinct()
    indexed_labels_df = with_running_total(labels_df, [], ["name"], F.lit(1), "number")
    class_lookup = Lookup(
        indexed_labels_df.selectExpr("name", "number - 1 AS predicted_class"),
        n=F.count("*"),
    )
    if class_lookup.measures["n"]:
        examples_df = class_lookup.join(
            counts_df.withColumnRenamed("label", "name"), ["name"]
        )
        examples_df = examples_df.selectExpr(
            *URL_FEATURES, "predicted_class AS label", "n_rows"
        )
        forest = fit_forest(
            Histogram(examples_df, bins), parameters, max(class_lookup.measures["n"], 2)
        )
        predictions_df = with_most_probable_class(split_df, forest)
    else:
        predictions_df = split_df.withColumns(
            {"predicted_class": F.lit(0), "confidence": F.lit(1.0)}
        )
    return class_lookup.join(predictions_df, ["predicted_class"]).selectExpr(
        "log_id", "label", "split", "name AS predicted_label", "confidence"
    )
