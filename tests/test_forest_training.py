import csv
import json
from collections import Counter
from dataclasses import astuple, replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    ATTACK_FIELDS,
    NOON,
    add_file,
    minutes_after_noon,
    make_df,
    make_log,
    make_logs_df,
    collect_sorted,
)
from wafsift.functions.urls import URL_FEATURES
from wafsift.inputs import Inputs
from wafsift.jobs import forest_backtest
from wafsift.jobs import forest_training as jobs
from wafsift.models import forest_training
from wafsift.models.binning import FeatureBins
from wafsift.models.forest import list_versions
from wafsift.models.forest_training import (
    Histogram,
    draw_candidates,
    fit_forest,
    tune_forest,
)
from wafsift.models.tree_growth import Cells, ForestParameters, grow_trees
from wafsift.models.trees import LEAF
from wafsift.models.versions import ModelError
from wafsift.operators.training_set import (
    daily_feature_counts,
    feature_counts,
    training_set,
)
from wafsift.plans import forests, traversal
from wafsift.sources.csv import read_csv
from wafsift.sources.tables import Table

EXAMPLE_SCHEMA = (
    ", ".join(f"{name} int" for name in [*URL_FEATURES, "label", "fold"])
    + ", n_rows bigint"
)
SMALL_FOREST_PARAMS = ForestParameters(n_trees=5, max_depth=4, feature_share=1.0)


def random_vectors(count, seed):
    return np.random.default_rng(seed).integers(0, [400, 10, 10, 5, 2], (count, 5))


def true_label(vectors):
    return ((vectors[:, 3] > 1) & (vectors[:, 1] > 2)).astype(int)


def make_examples_df(spark, count=600):
    vectors = random_vectors(count, 10)
    indices = np.arange(count)
    rows = np.column_stack([vectors, true_label(vectors), indices % 3, 1 + indices % 4])
    return make_df(spark, rows.tolist(), EXAMPLE_SCHEMA)


class NoResampling:
    """Stub RNG that makes the bootstrap sample include every row exactly once."""

    random = np.random.default_rng(0).random

    def poisson(self, means):
        return means.copy()


def test_tree_splits_match_exhaustive_search():
    rng = np.random.default_rng(11)
    vectors = rng.integers(0, 9, (300, 5))
    labels = rng.integers(0, 3, 300)
    weights = rng.integers(1, 5, 300)
    params = ForestParameters(
        n_trees=2, max_depth=5, min_leaf=7, min_split=20, feature_share=1.0
    )
    forest = grow_trees(
        Cells(vectors, labels, weights, 3), params, [NoResampling()] * 2
    )

    def class_counts(mask):
        return np.bincount(labels[mask], weights[mask], 3)

    def weighted_gini(mask, goes_left):
        child_counts = [class_counts(mask & goes_left), class_counts(mask & ~goes_left)]
        if min(counts.sum() for counts in child_counts) < params.min_leaf:
            return np.inf
        return sum(
            counts.sum() - (counts**2).sum() / counts.sum() for counts in child_counts
        )

    def check_subtree(node, mask, depth):
        assert forest.counts[node].tolist() == class_counts(mask).tolist()
        min_impurity = min(
            weighted_gini(mask, column <= threshold)
            for column in vectors.T
            for threshold in range(9)
        )
        can_split = (
            depth < params.max_depth and class_counts(mask).sum() >= params.min_split
        )
        if not (
            can_split
            and np.count_nonzero(class_counts(mask)) > 1
            and min_impurity < np.inf
        ):
            assert forest.feature[node] == LEAF
            return
        goes_left = vectors[:, forest.feature[node]] <= forest.threshold[node]
        assert weighted_gini(mask, goes_left) == pytest.approx(min_impurity)
        check_subtree(forest.left[node], mask & goes_left, depth + 1)
        check_subtree(forest.right[node], mask & ~goes_left, depth + 1)

    for root in forest.roots:
        check_subtree(root, np.ones(300, dtype=bool), 0)


def test_bins_are_equal_frequency_and_separate_rare_values(spark):
    uniform_lengths = [(0, n, 0, 0, 0, 0, 1) for n in range(3200)]
    mostly_zero = [(1, 0, 0, 0, n, 0, 1 if n else 10**6) for n in range(100)]
    schema = ", ".join(f"{name} int" for name in ["forest_no", *URL_FEATURES, "n_rows"])
    df = make_df(spark, uniform_lengths + mostly_zero, schema)
    assert collect_sorted(FeatureBins(df, 32).histogram(df)) == [
        *((0, bin_index, 0, 0, 0, 0, 100) for bin_index in range(32)),
        (1, 0, 0, 0, 0, 0, 10**6),
        (1, 0, 0, 0, 1, 0, 99),
    ]


def test_forest_generalizes_and_is_independent_of_partitioning(spark, either_plan):
    forest = fit_forest(
        Histogram(make_examples_df(spark).repartition(7)), SMALL_FOREST_PARAMS
    )
    test_vectors = random_vectors(2000, 12)
    assert (
        np.mean(
            forest.probabilities(test_vectors).argmax(axis=1)
            == true_label(test_vectors)
        )
        > 0.99
    )
    assert len(forest.roots) == SMALL_FOREST_PARAMS.n_trees
    single_partition_forest = fit_forest(
        Histogram(make_examples_df(spark).coalesce(1)), SMALL_FOREST_PARAMS
    )
    assert single_partition_forest.to_arrow() == forest.to_arrow()


def test_training_accepts_single_example_and_rejects_empty_input(spark):
    forest = fit_forest(
        Histogram(make_df(spark, [(1, 1, 1, 1, 1, 1, 0, 1)], EXAMPLE_SCHEMA)),
        SMALL_FOREST_PARAMS,
    )
    assert forest.probabilities(np.zeros((1, 5))).tolist() == [[0, 1]]
    with pytest.raises(ModelError):
        Histogram(make_df(spark, [], EXAMPLE_SCHEMA))


def test_candidates_span_the_search_space():
    param_values = np.array([astuple(candidate) for candidate in draw_candidates()]).T
    for values, (lower, upper) in zip(
        param_values, [(50, 300), (3, 20), (1, 20), (2, 20), (0.1, 1)]
    ):
        margin = (upper - lower) / 16
        assert lower <= values.min() <= lower + margin
        assert upper - margin <= values.max() <= upper
    assert draw_candidates() == draw_candidates() != draw_candidates(seed=1)


def test_trial_reports_held_out_fold_accuracy(spark):
    noisy_df = make_examples_df(spark).withColumn(
        "label", F.expr("if(url_length % 7 = 0, 1 - label, label)")
    )
    # Reduce the cardinality of url_length so any two folds produce the same bins as all three.
    noisy_df = noisy_df.withColumn("url_length", F.expr("url_length % 20"))
    best_params, report_df = tune_forest(Histogram(noisy_df), trials=3)
    trials = report_df.orderBy(F.desc("mean_accuracy"), "trial").collect()
    assert [trial.is_best for trial in trials] == [True, False, False]
    assert (trials[0][2:7], trials[0].n_rows) == (astuple(best_params), 1500)

    held_out = np.array(noisy_df.where("fold = 1").collect())
    forest = fit_forest(Histogram(noisy_df.where("fold != 1")), best_params)
    predictions = forest.probabilities(held_out[:, :5])[:, 1] > 0.5
    assert trials[0].accuracy_2 == pytest.approx(
        np.average(predictions == held_out[:, 5], weights=held_out[:, 7])
    )


def test_trials_and_trees_are_independent_of_task_size(spark, request):
    def train():
        label = F.expr("if(url_length % 7 = 0, 1 - label, label)")
        histogram = Histogram(make_examples_df(spark).withColumn("label", label))
        best_params, report_df = tune_forest(histogram, trials=2)
        return collect_sorted(report_df), fit_forest(histogram, best_params).to_arrow()

    baseline = train()
    request.getfixturevalue("as_if_large")
    assert train() == baseline


def test_tuning_completes_on_large_histogram(spark, monkeypatch):
    monkeypatch.setattr(
        forest_training, "draw_candidates", lambda *_: [SMALL_FOREST_PARAMS]
    )
    histogram = Histogram(make_examples_df(spark, 400_000), bins=256)
    assert histogram.cells.count() > 250_000
    assert tune_forest(histogram, trials=1)[1].first().mean_accuracy == 1


def test_tuning_runs_32_trials_and_selects_one_best(spark, small_data):
    trials = forests.forest_tune(spark, small_data).toPandas().sort_values("trial")
    assert trials.trial.tolist() == list(range(1, 33))
    assert trials.trial[trials.is_best].tolist() == [
        trials.trial[trials.mean_accuracy.idxmax()]
    ]


@pytest.mark.parametrize("n_types", [0, 1100])
def test_classifier_handles_zero_or_many_attack_types(spark, n_types):
    logs = [
        make_log(
            n,
            url_path="." * (n % 40) + "/" * (n // 40),
            log_type="WF",
            attack_description=str(n),
        )
        for n in range(n_types)
    ]
    scored_pdf = jobs.classify_attack_types(
        make_logs_df(spark, logs), SMALL_FOREST_PARAMS
    ).toPandas()
    assert len(scored_pdf) == n_types and set(scored_pdf.predicted_label) <= set(
        scored_pdf.label
    )


@pytest.mark.parametrize(
    ("query", "scale", "margin"),
    [
        (forests.forest_train, "sf0.01", 0.02),
        (forests.traversal_training_job, "sf0.1", 0.03),
    ],
)
def test_held_out_accuracy_is_within_margin_of_rule_baseline(
    spark, data_root, query, scale, margin
):
    data_dir = f"{data_root}/{scale}"
    predictions_df = query(spark, data_dir).join(
        traversal.traversal_rule_flags(spark, data_dir), "log_id"
    )
    forest_accuracy, rule_accuracy = (
        predictions_df.where("split = 'test'")
        .selectExpr(
            "avg(int(prediction = dir_trav))",
            "avg(int(dir_trav_prediction = dir_trav))",
        )
        .first()
    )
    assert forest_accuracy >= rule_accuracy - margin


def test_attack_type_classifier_beats_majority_class_baseline(spark, medium_data):
    test_pdf = (
        forests.attack_type_forest(spark, medium_data)
        .where("split = 'test'")
        .toPandas()
    )
    assert (test_pdf.predicted_label != test_pdf.label).mean() <= 0.75 * (
        test_pdf.label != "BENIGN"
    ).mean()
    assert test_pdf.confidence.between(0, 1, inclusive="right").all()


def test_training_job_writes_reports_and_loadable_model(inputs, tmp_path):
    scored_df, summary = jobs.train_traversal_classifier(
        inputs, NOON, str(tmp_path), trials=2
    )
    scored_pdf = scored_df.toPandas()
    counts = summary["row_counts"]
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert (len(scored_pdf), len(test_pdf)) == (counts["merged"], counts["test"])
    assert (scored_pdf.prediction == scored_pdf.reloaded_prediction).all()
    assert summary["test_accuracy"] == pytest.approx(
        (test_pdf.prediction == test_pdf.dir_trav).mean()
    )

    reports_dir = tmp_path / "reports" / summary["model_version"]
    assert json.loads((reports_dir / "summary.json").read_text()) == summary
    report_row_counts = Counter()
    for path in reports_dir.glob("*/*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            report_row_counts[path.parent.name] += len(list(csv.DictReader(csv_file)))
    assert report_row_counts == {
        "attack_paths": counts["unique_attack_paths"],
        "attacks": counts["attack_logs"],
        "benign": counts["unique_benign_logs"],
        "trials": 2,
        "classification_report": 5,
        "confusion_matrix": 4,
        "feature_importance": 5,
        "shapley_values": counts["test"],
        "shapley_summary": 5,
    }
    shap_summary = read_csv(
        inputs.spark, f"{reports_dir}/shapley_summary", jobs.SHAPLEY_SUMMARY_SCHEMA
    )
    shap_summary = shap_summary.orderBy(F.desc("mean_abs_shap"), "feature").toPandas()
    means = scored_pdf.groupby("split").probability.mean()
    assert shap_summary.shap_rank.tolist() == [1, 2, 3, 4, 5] and set(
        shap_summary.n_test
    ) == {len(test_pdf)}
    assert np.allclose(
        shap_summary[["mean_probability", "base_value"]], means[["test", "train"]]
    )
    assert shap_summary.mean_shap.sum() == pytest.approx(
        means["test"] - means["train"], abs=1e-9
    )
    assert shap_summary.importance.sum() == pytest.approx(1)
    retrained_inputs = replace(
        inputs, locations={"forest_trees": str(tmp_path / "forest_trees")}
    )
    assert retrained_inputs.forest().version == summary["model_version"]


def test_training_without_recent_benign_logs_fails_before_writing(spark, tmp_path):
    add_file(
        tmp_path,
        "waf_logs",
        [
            make_log(1, minutes_after_noon(days=-1), **ATTACK_FIELDS),
            make_log(2, minutes_after_noon(-61)),
        ],
    )
    with pytest.raises(ModelError, match="both"):
        jobs.train_traversal_classifier(
            Inputs(spark, tmp_path), NOON, str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_backtest_trains_on_previous_five_days(inputs):
    logs_df = inputs.logs()
    day = NOON.date() - timedelta(days=3)
    lookback_df = logs_df.where(
        F.col("log_date").between(day - timedelta(days=5), day - timedelta(days=1))
    )
    expected_df = feature_counts(training_set(lookback_df), "dir_trav")
    actual_df = daily_feature_counts(logs_df, 5).where(
        (F.col("log_date") == day) & (F.col("split") == "train")
    )
    assert collect_sorted(actual_df, *expected_df.columns) == collect_sorted(
        expected_df
    )


def test_resumed_backtest_trains_only_missing_days(
    spark, medium_data, tmp_path, monkeypatch
):
    inputs = Inputs(spark, medium_data)
    store_trees = forest_backtest.store_trees

    def store_then_interrupt(store, trees):
        store_trees(store, trees)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(forest_backtest, "store_trees", store_then_interrupt)
        forest_backtest.backtest_daily_training(inputs, str(tmp_path), days_per_step=4)
    resumed_df, summary = forest_backtest.backtest_daily_training(inputs, str(tmp_path))
    trees_df = Table(spark, f"{tmp_path}/daily_forest_trees").read()
    assert summary["trained"] == list_versions(trees_df)[4:]
    assert collect_sorted(resumed_df) == collect_sorted(
        forests.forest_daily_retrain(spark, medium_data)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_daily_forests_meet_recall_and_false_positive_targets(spark, data_root, scale):
    daily_metrics_df = forests.forest_daily_retrain(spark, f"{data_root}/{scale}")
    totals = daily_metrics_df.drop("log_date").toPandas().sum()
    assert totals.true_positives >= 0.7 * totals.test_attacks
    assert totals.false_positive_paths <= 0.05 * totals.test_benign_paths
