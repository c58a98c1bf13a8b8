"""Tests for loading, scoring, evaluating and explaining random forests."""

import random
from itertools import permutations
from statistics import fmean

import numpy as np
import pytest

from tests.builders import make_df, make_decision_stump, collect_sorted
from wafsift.functions.urls import URL_FEATURES
from wafsift.models import forest_scoring, shapley
from wafsift.models.forest import (
    feature_importance,
    load_forest,
    save_forest,
    list_versions,
)
from wafsift.models.forest_scoring import predict_by_version, with_forest_scores
from wafsift.models.shapley import (
    EXPLANATION_COLUMNS,
    SHAPLEY_COLUMNS,
    with_shapley_values,
)
from wafsift.models.versions import ModelError
from wafsift.operators.evaluation import (
    classification_report,
    confusion_matrix,
    outcome_counts,
)
from wafsift.plans import forests, traversal
from wafsift.sources.tables import Table

FEATURE_SCHEMA = ", ".join(f"{name} int" for name in URL_FEATURES)


def random_vectors(count, seed=8):
    rng = random.Random(seed)
    return [
        tuple(rng.randrange(upper) for upper in (160, 18, 12, 24, 2))
        for _ in range(count)
    ]


def predict_reference(trees, vector):
    def predict_tree(tree, node=0):
        while tree.split_feature[node] != -1:
            goes_left = vector[tree.split_feature[node]] <= tree.split_value[node]
            node = (tree.left_child if goes_left else tree.right_child)[node]
        return tree.n_attack[node] / (tree.n_attack[node] + tree.n_benign[node])

    return fmean(map(predict_tree, trees))


def test_grid_lookup_matches_tree_traversal(spark, inputs, monkeypatch):
    forest = inputs.forest()
    trees = (
        inputs.table("forest_trees")
        .where(f"model_version = '{forest.version}'")
        .collect()
    )
    features_df = make_df(
        spark, [(0,) * 5, (10**6,) * 5, *random_vectors(500)], FEATURE_SCHEMA
    )
    grid_scores_df = with_forest_scores(features_df, forest)
    assert (
        "Python" not in grid_scores_df._jdf.queryExecution().executedPlan().toString()
    )
    monkeypatch.setattr(forest_scoring, "MAX_GRID_CELLS", 0)
    assert collect_sorted(grid_scores_df) == collect_sorted(
        with_forest_scores(features_df, forest)
    )
    for *vector, probability, prediction in collect_sorted(grid_scores_df):
        assert probability == pytest.approx(predict_reference(trees, vector), abs=1e-14)
        assert prediction == (probability > 0.5)


@pytest.mark.parametrize("cut", [5.0, 5.9, 50_000.0])
def test_split_tie_goes_left_and_probability_tie_predicts_benign(spark, cut):
    forest = load_forest(
        make_df(
            spark,
            [make_decision_stump(1, "v", 0, cut, low=(1, 1), high=(0, 1))],
            "forest_trees",
        )
    )
    features_df = make_df(
        spark, [(int(cut), 0, 0, 0, 0), (int(cut) + 1, 0, 0, 0, 0)], FEATURE_SCHEMA
    )
    scored_df = with_forest_scores(features_df, forest)
    assert collect_sorted(scored_df, "probability", "prediction") == [(0.5, 0), (1, 1)]


@pytest.mark.parametrize(
    ("position", "broken"),
    [
        (2, [7, -1, -1]),
        (2, [None, -1, -1]),
        (3, [None, 0, 0]),
        (3, [1.0]),
        (4, [0, -1, -1]),
        (4, [2, -1, -1]),
        (5, [3, -1, -1]),
        (6, [1, -1, 1]),
        (6, None),
    ],
)
def test_load_forest_rejects_malformed_latest_version(spark, position, broken):
    tree = list(make_decision_stump(2, "new", 0, 5))
    tree[position] = broken
    with pytest.raises(ModelError, match="new is malformed"):
        load_forest(
            make_df(
                spark, [make_decision_stump(1, "earlier", 0, 5), tree], "forest_trees"
            )
        )


def test_load_forest_raises_on_empty_table(spark):
    with pytest.raises(ModelError, match="no forest"):
        load_forest(make_df(spark, [], "forest_trees"))


def test_save_forest_appends_version_that_round_trips(spark, inputs, tmp_path):
    store = Table(spark, str(tmp_path))
    forest = inputs.forest()
    versions = [save_forest(store, forest) for _ in range(2)]
    assert list_versions(store.read()) == versions
    assert store.read().select("tree_id").distinct().count() == 2 * len(forest.roots)
    reloaded = load_forest(store.read())
    assert reloaded.version == versions[1] and reloaded.to_arrow() == forest.to_arrow()


def test_predict_by_version_selects_model_per_row(spark, either_plan):
    trees_df = make_df(
        spark,
        [
            make_decision_stump(1, "a", 0, 50),
            make_decision_stump(2, "b", 1, 3),
            make_decision_stump(3, "c", 0, 0),
        ],
        "forest_trees",
    )
    rows = [(*vector, version) for vector in random_vectors(300) for version in "ab"]
    predictions_df = predict_by_version(
        make_df(spark, rows, f"{FEATURE_SCHEMA}, model_version string"), trees_df
    )
    assert collect_sorted(predictions_df) == sorted(
        (*row, row[0] > 50 if row[5] == "a" else row[1] > 3) for row in rows
    )


def test_feature_importance_skips_zero_gain_trees(spark):
    single_leaf = ([-1], [0], [-1], [-1], [3], [1])
    trees = [
        make_decision_stump(1, "a", 3, 0),
        make_decision_stump(2, "a", 0, 9),
        make_decision_stump(3, "a", 0, 7),
        (4, "a", *single_leaf),
    ]
    importance_df = feature_importance(
        make_df(spark, [*trees, (5, "b", *single_leaf)], "forest_trees")
    )
    ranked = collect_sorted(
        importance_df, "model_version", "importance_rank", "feature", "importance"
    )
    assert [row[2:] for row in ranked[:3]] == [
        ("url_length", 2 / 3),
        ("num_traversals", 1 / 3),
        ("ends_with_slash", 0),
    ]
    assert [row[2:] for row in ranked[5:]] == [
        (name, 0) for name in sorted(URL_FEATURES)
    ]


def test_undefined_metrics_are_zero_for_single_class_or_empty_input(spark):
    predictions_df = make_df(spark, [(1, 1), (1, 1)], "actual int, predicted int")
    outcomes_df = predictions_df.agg(*outcome_counts("actual", "predicted"))
    assert collect_sorted(confusion_matrix(outcomes_df)) == [
        (0, 0, 0),
        (0, 1, 0),
        (1, 0, 0),
        (1, 1, 2),
    ]
    assert collect_sorted(classification_report(outcomes_df)) == [
        ("0", 0, 0, 0, 0),
        ("1", 1, 1, 1, 2),
        ("accuracy", 1, 1, 1, 2),
        ("macro avg", 0.5, 0.5, 0.5, 2),
        ("weighted avg", 1, 1, 1, 2),
    ]
    empty_report_df = classification_report(
        predictions_df.limit(0).agg(*outcome_counts("actual", "predicted"))
    )
    assert [row[1:] for row in collect_sorted(empty_report_df)] == [(0, 0, 0, 0)] * 5


def test_shapley_values_equal_mean_marginal_contribution_over_permutations(
    spark, inputs, monkeypatch
):
    forest = inputs.forest()
    monkeypatch.setattr(shapley, "_COMPARISONS_PER_TASK", 10_000)
    monkeypatch.setattr(shapley, "LEAVES_PER_PASS", len(forest.feature) // 5)
    background = random_vectors(30) + [(20, 1, 2, 0, 0)] * 10
    shap_df = with_shapley_values(
        make_df(spark, random_vectors(4, seed=9) * 2, FEATURE_SCHEMA),
        make_df(spark, background, FEATURE_SCHEMA),
        forest,
    )
    actual = collect_sorted(shap_df, *URL_FEATURES, *EXPLANATION_COLUMNS)
    assert len(actual) == 8
    for row in actual:
        coalitions = [
            [mask >> feature & 1 for feature in range(5)] for mask in range(32)
        ]
        coalition_values = [
            forest.probabilities(np.where(c, row[:5], background))[:, 1].mean()
            for c in coalitions
        ]
        contributions = np.zeros(5)
        for order in permutations(range(5)):
            mask = 0
            for feature in order:
                contributions[feature] += (
                    coalition_values[mask | 1 << feature] - coalition_values[mask]
                )
                mask |= 1 << feature
        assert row[5:] == pytest.approx(
            (coalition_values[31], coalition_values[0], *contributions / 120), abs=1e-13
        )


@pytest.mark.parametrize(
    ("leaves", "earned"), [({}, 0.4), ({"low": (1, 0), "high": (2, 0)}, 0)]
)
def test_unused_features_have_zero_shapley_values(spark, leaves, earned):
    forest = load_forest(
        make_df(spark, [make_decision_stump(1, "v", 1, 3, **leaves)], "forest_trees")
    )
    features_df = make_df(spark, [(1, 0, 3, 4, 0), (5, 9, 7, 8, 1)], FEATURE_SCHEMA)
    actual = collect_sorted(
        with_shapley_values(features_df, features_df, forest), *SHAPLEY_COLUMNS
    )
    assert actual == [
        (0, pytest.approx(-earned), 0, 0, 0),
        (0, pytest.approx(earned), 0, 0, 0),
    ]


def test_shapley_summary_aggregates_per_row_values(spark, small_data):
    labels_df = traversal.traversal_training_set(spark, small_data).select(
        "log_id", "dir_trav"
    )
    shap_df = forests.forest_shapley_values(spark, small_data)
    pdf = shap_df.join(labels_df, "log_id", "full").toPandas()
    shap_values = pdf[list(SHAPLEY_COLUMNS)]
    assert np.allclose(
        pdf.base_value + shap_values.sum(axis=1), pdf.probability, rtol=0, atol=1e-13
    )
    assert np.allclose(pdf.base_value, pdf.probability.mean(), rtol=0, atol=1e-13)
    ranks = shap_values.abs().mean().rank(ascending=False)
    for feature, *summary in forests.forest_shapley_summary(
        spark, small_data
    ).collect():
        column = shap_values[f"shap_{feature}"]
        means = [
            column.abs().mean(),
            *(column[pdf.dir_trav == label].mean() for label in (1, 0)),
        ]
        assert summary == pytest.approx([*means, ranks[column.name]])
