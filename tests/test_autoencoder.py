import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import NOON, make_df, collect_sorted
from tests.comparing import assert_same_rows
from wafsift.inputs import Inputs
from wafsift.jobs import autoencoder_training as jobs
from wafsift.models.autoencoder import (
    compare_versions,
    load_autoencoder,
    with_anomaly_flag,
)
from wafsift.models.autoencoder_training import (
    Shards,
    TrainingParameters,
    continue_training,
    fit_autoencoder,
    fit_autoencoder_resumably,
    tune_autoencoder,
)
from wafsift.models.network import (
    layer_widths,
    loss_and_gradient,
    pack_parameters,
    unpack_parameters,
)
from wafsift.models.partition_sums import sum_over_batches
from wafsift.models.scaling import Scaling
from wafsift.models.versions import ModelError
from wafsift.operators.behavior import METRICS, WINDOW_KEY, behavior_windows
from wafsift.plans import autoencoders, recon
from wafsift.plans import windows as window_plans
from wafsift.sources.files import Journal
from wafsift.sources.workspace import materialize

FAST_TRAINING_PARAMS = TrainingParameters(epochs=3)


def scores(layers, features):
    activations = features
    for weights, biases in layers[:-1]:
        activations = activations @ weights.T + biases
        activations = activations * (activations.real > 0)
    return ((activations @ layers[-1][0].T + layers[-1][1] - features) ** 2).mean(
        axis=1
    )


def numeric_gradient(parameters, widths, features):
    """Compute the loss gradient by complex-step differentiation, accurate to machine precision."""
    steps = 1e-30j * np.eye(len(parameters))
    losses = np.array(
        [
            scores(unpack_parameters(parameters + step, widths), features).mean()
            for step in steps
        ]
    )
    return losses.imag * 1e30


def collect_scaled_matrix(windows, scaling):
    return np.array(windows.select(*scaling.columns().values()).collect())


@pytest.fixture(scope="module")
def windows(inputs):
    return materialize(behavior_windows(inputs.logs(), inputs.sites()))


def interrupt_after_records(patch, n_records):
    original_append = Journal.append

    def append_then_interrupt(journal, document):
        original_append(journal, document)
        if len(journal) == n_records:
            raise InterruptedError

    patch.setattr(Journal, "append", append_then_interrupt)


def test_scaling_neither_clips_nor_divides_by_zero(spark, tmp_path):
    schema = "a bigint, constant double"
    scaling = Scaling.fit(
        make_df(spark, [(2, 5.0), (6, 5.0)], schema), ["a", "constant"]
    )
    scaling.save(spark, str(tmp_path))
    columns = Scaling.load(spark, str(tmp_path)).columns().values()
    unseen_df = make_df(spark, [(10, 5.0), (None, 7.0)], schema)
    assert collect_sorted(unseen_df.select(*columns)) == [(-0.5, 2), (2, 0)]
    assert Scaling.fit(make_df(spark, [], schema), ["a"]) is None


def test_all_windows_are_scaled_by_training_day_min_max(spark, small_data, windows):
    windows_pdf = windows.toPandas().set_index(list(WINDOW_KEY)).sort_index()
    train_pdf = windows_pdf[
        windows_pdf.index.get_level_values("window_start").strftime("%F")
        == "2025-06-02"
    ]
    actual = collect_sorted(window_plans.window_min_max_scaling(spark, small_data))
    expected = (windows_pdf - train_pdf.min()) / (
        train_pdf.max() - train_pdf.min()
    ).replace(0, 1)
    assert np.allclose([row[3:] for row in actual], expected, rtol=1e-12)


def test_backpropagation_matches_numeric_gradient_for_stacked_networks():
    rng = np.random.default_rng(13)
    widths = layer_widths(9, 4)
    stacked_parameters = rng.normal(0, 0.5, (2, 237))
    features = rng.random((50, 9))
    for parameters, loss, gradient in zip(
        stacked_parameters, *loss_and_gradient(stacked_parameters, widths, features)
    ):
        assert loss == pytest.approx(
            scores(unpack_parameters(parameters, widths), features).mean()
        )
        assert np.allclose(
            gradient, numeric_gradient(parameters, widths, features), rtol=1e-10
        )


def test_tree_aggregation_combines_partial_sums(spark):
    def summarize(batch):
        return [np.asarray(batch["id"]).sum(), np.ones(2) * len(batch)]

    total, count = sum_over_batches(
        spark.range(0, 100, 1, 9).where("id < 70"), summarize, 9, fan_in=2
    )
    assert (total, count.tolist()) == (sum(range(70)), [70, 70])


@pytest.mark.parametrize(
    ("column", "broken"),
    [
        ("ld", "ld + 1"),
        ("w2", "slice(w2, 1, 2)"),
        ("w1", "transform(w1, (unit, i) -> slice(unit, 1, 9 - i))"),
        ("b4", "transform(b4, b -> double('nan'))"),
        ("feature_min", "slice(feature_min, 1, 8)"),
        ("threshold", "double(NULL)"),
    ],
)
def test_loading_malformed_model_raises(inputs, column, broken):
    with pytest.raises(ModelError, match="malformed"):
        load_autoencoder(
            inputs.table("autoencoder_models").withColumn(column, F.expr(broken))
        )


def test_loading_missing_model_raises(inputs):
    with pytest.raises(ModelError, match="no autoencoder"):
        load_autoencoder(inputs.table("autoencoder_models").limit(0))


def test_weights_are_unaffected_by_partitioning_or_interruption(
    windows, tmp_path, monkeypatch
):
    scaling = Scaling.fit(windows, METRICS)
    baseline_model = fit_autoencoder(
        Shards(windows.coalesce(1), WINDOW_KEY, scaling, 100), FAST_TRAINING_PARAMS
    )
    shards = Shards(windows.repartition(5), WINDOW_KEY, scaling, 100)
    assert shards.count > 1
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        interrupt_after_records(patch, 2)
        fit_autoencoder_resumably(shards, str(tmp_path), FAST_TRAINING_PARAMS)
    resumed_model, losses = fit_autoencoder_resumably(
        shards, str(tmp_path), FAST_TRAINING_PARAMS
    )
    assert (
        pack_parameters(resumed_model.layers).tolist()
        == pack_parameters(baseline_model.layers).tolist()
    )
    assert (
        len(losses)
        == len(list(tmp_path.glob("*/*.json")))
        == FAST_TRAINING_PARAMS.epochs
    )

    filtered_shards = Shards(
        windows.where("total_requests > 1"), WINDOW_KEY, scaling, 100
    )
    assert (
        fit_autoencoder_resumably(filtered_shards, str(tmp_path), FAST_TRAINING_PARAMS)[
            1
        ]
        != losses
    )


def test_continued_training_matches_full_batch_adam(
    inputs, windows, tmp_path, monkeypatch
):
    model = inputs.autoencoder()
    features = collect_scaled_matrix(windows, model.scaling)
    parameters = pack_parameters(model.layers)
    first_moment = second_moment = 0
    expected_losses = [scores(model.layers, features).mean()]
    for step in range(1, 5):
        gradient = numeric_gradient(parameters, model.widths, features)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        parameters = (
            parameters - model.lr * first_moment / (1 - 0.9**step) / denominator
        )
        expected_losses.append(
            scores(unpack_parameters(parameters, model.widths), features).mean()
        )

    shards = Shards(windows, WINDOW_KEY, model.scaling, 100)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        interrupt_after_records(patch, 2)
        continue_training(shards, model, str(tmp_path), epochs=4)
    trained_model, losses = continue_training(shards, model, str(tmp_path), epochs=4)
    assert losses == pytest.approx(expected_losses, rel=1e-10)
    assert np.allclose(pack_parameters(trained_model.layers), parameters, rtol=1e-9)


def test_batched_trials_match_standalone_training(windows):
    folds_df = windows.withColumn("fold", F.pmod(F.hash(*WINDOW_KEY), 3))
    scaling = Scaling.fit(windows, METRICS)
    shards = Shards(folds_df, WINDOW_KEY, scaling)
    best_params, report_df = tune_autoencoder(
        shards, trials=6, base=FAST_TRAINING_PARAMS
    )
    trials = report_df.orderBy(F.desc("score")).collect()
    assert [trial.is_best for trial in trials] == [True] + [False] * 5
    assert (trials[0].ld, trials[0].lr) == (best_params.ld, best_params.lr)
    assert {trial.ld for trial in trials} == {3, 4, 5} and all(
        1e-4 <= t.lr <= 1e-2 for t in trials
    )

    train_shards = Shards(folds_df.where("fold != 2"), WINDOW_KEY, scaling)
    train_shards.mean_row = shards.mean_row
    standalone_scores = scores(
        fit_autoencoder(train_shards, best_params).layers,
        collect_scaled_matrix(folds_df.where("fold = 2"), scaling),
    )
    assert trials[0].mse_3 == pytest.approx(standalone_scores.mean(), rel=1e-9)
    with pytest.raises(ModelError, match="at least 3"):
        tune_autoencoder(Shards(folds_df.limit(2), WINDOW_KEY, scaling))


@pytest.mark.parametrize("shard_rows", [300, 10_000])
def test_tuning_results_do_not_depend_on_parallelism(windows, shard_rows, monkeypatch):
    folds_df = windows.withColumn("fold", F.pmod(F.hash(*WINDOW_KEY), 3))
    shards = Shards(folds_df, WINDOW_KEY, Scaling.fit(windows, METRICS), shard_rows)
    assert shards.count * shards.lanes_for(9) > 1
    parallel_trials = collect_sorted(
        tune_autoencoder(shards, trials=3, base=FAST_TRAINING_PARAMS)[1]
    )
    monkeypatch.setattr(shards, "lanes_for", lambda n_parts: 1)
    assert (
        collect_sorted(tune_autoencoder(shards, trials=3, base=FAST_TRAINING_PARAMS)[1])
        == parallel_trials
    )


def test_weight_averaging_across_shards_beats_mean_baseline(spark, medium_data):
    inputs = Inputs(spark, medium_data)
    windows = materialize(behavior_windows(inputs.logs(), inputs.sites()))
    shards = Shards(windows, WINDOW_KEY, Scaling.fit(windows, METRICS), shard_rows=400)
    features = collect_scaled_matrix(windows, shards.scaling)
    assert shards.count >= 7
    assert (
        scores(fit_autoencoder(shards).layers, features).mean()
        < features.var(axis=0).mean()
    )


def test_model_versions_are_compared_in_single_scan(inputs, windows):
    latest_model = inputs.autoencoder()
    models = [
        replace(latest_model, version=f"v{n:02}", threshold=n / 10_000)
        for n in range(50)
    ]
    comparison_df = compare_versions(windows, models)
    assert (
        comparison_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("LogicalRDD")
        == 1
    )
    expected_scores = scores(
        latest_model.layers, collect_scaled_matrix(windows, latest_model.scaling)
    )
    assert collect_sorted(comparison_df, "model_version", "n_flagged", "n_shared") == [
        (
            model.version,
            sum(expected_scores > model.threshold),
            sum(expected_scores > 0.0049),
        )
        for model in models
    ]


def test_trained_weights_beat_mean_baseline(spark, medium_data):
    inputs = Inputs(spark, medium_data)
    weights_pdf = autoencoders.autoencoder_train(spark, inputs).toPandas()
    weight_matrices = [
        layer_pdf.pivot(index="unit", columns="source", values="weight")
        for _, layer_pdf in weights_pdf.groupby("layer")
    ]
    layers = [
        (matrix.drop(columns=-1).to_numpy(), matrix[-1].to_numpy())
        for matrix in weight_matrices
    ]
    windows = behavior_windows(inputs.logs(), inputs.sites())
    features = collect_scaled_matrix(windows, Scaling.fit(windows, METRICS))
    assert len(weights_pdf) == 237
    assert scores(layers, features).mean() < 0.5 * features.var(axis=0).mean()


def test_training_job_saves_model_that_reproduces_anomaly_flags(inputs, tmp_path):
    scored_df, summary = jobs.train_recon_detector(
        inputs, NOON, str(tmp_path), trials=3
    )
    updated_inputs = replace(
        inputs, locations={"autoencoder_models": f"{tmp_path}/autoencoder_models"}
    )
    saved_model = updated_inputs.autoencoder()
    rescored_df = with_anomaly_flag(
        scored_df.drop("anomaly_score", "is_anomaly"), saved_model
    )
    assert_same_rows(rescored_df.drop("model_version"), scored_df)
    anomaly_scores = scored_df.toPandas().anomaly_score
    assert (
        saved_model.threshold
        == summary["threshold"]
        == pytest.approx(np.percentile(anomaly_scores, 99))
    )
    assert [
        record["anomaly_score"] for record in summary["highest_scores"]
    ] == anomaly_scores.nlargest(10).tolist()
    best_params = json.loads(
        (
            tmp_path / "reports" / saved_model.version / "best_parameters.json"
        ).read_text()
    )
    assert collect_sorted(scored_df.select("best_ld", "best_lr").distinct()) == [
        (best_params["ld"], best_params["lr"])
    ]


def test_tuning_job_saves_best_parameters(spark, small_data, tmp_path):
    trials_df = autoencoders.autoencoder_tune(spark, small_data, str(tmp_path))
    saved_params = Journal(spark, f"{tmp_path}/best_parameters").latest()
    assert collect_sorted(trials_df, "trial") == [(number,) for number in range(1, 16)]
    assert collect_sorted(trials_df.where("is_best"), "ld", "lr") == [
        (saved_params["ld"], saved_params["lr"])
    ]


def test_warm_start_appends_version_with_mean_score_equal_to_final_loss(
    spark, inputs, tmp_path
):
    store = jobs.get_autoencoder_store(inputs, str(tmp_path))
    store.append(inputs.table("autoencoder_models"))
    inputs = replace(inputs, locations={"autoencoder_models": store.root})
    existing_versions = collect_sorted(store.read())
    loss_curve_df, summary = jobs.warm_start_autoencoder(
        inputs, str(tmp_path), epochs=2
    )
    assert collect_sorted(store.read())[:-1] == existing_versions
    mean_scores = collect_sorted(
        recon.autoencoder_version_comparison(spark, inputs),
        "model_version",
        "mean_score",
    )
    losses = dict(collect_sorted(loss_curve_df, "epoch", "loss"))
    assert mean_scores[-2][1] == pytest.approx(losses[0])
    assert mean_scores[-1] == (summary["model_version"], pytest.approx(losses[2]))


def test_event_hours_above_99th_percentile_are_flagged(spark, small_data):
    hourly_pdf = autoencoders.event_series_anomalies(spark, small_data).toPandas()
    assert hourly_pdf.is_anomaly.any()
    assert (
        hourly_pdf.is_anomaly
        == (hourly_pdf.anomaly_score > hourly_pdf.anomaly_score.quantile(0.99))
    ).all()


def test_windows_with_findings_score_above_normal_baseline(spark, medium_data):
    scored_pdf = autoencoders.autoencoder_normal_baseline(spark, medium_data).toPandas()
    normal_scores = scored_pdf.anomaly_score[scored_pdf.is_normal]
    assert scored_pdf.anomaly_score[~scored_pdf.is_normal].mean() > normal_scores.mean()
    assert np.allclose(scored_pdf.threshold, np.percentile(normal_scores, 99))
    assert (
        scored_pdf.is_anomaly == (scored_pdf.anomaly_score > scored_pdf.threshold)
    ).all()


def test_injected_outlier_is_flagged_with_arbitrary_feature_count(spark):
    normal_rows = [
        (n, math.sin(n), 2 * math.sin(n), -math.sin(n), 1.0) for n in range(1000)
    ]
    series_df = make_df(
        spark,
        [*normal_rows, (-1, 1.0, -2.0, 1.0, 1.0)],
        "id int, a double, b double, c double, d double",
    )
    flagged_df = jobs.flag_anomalous_rows(
        series_df, ["id"], list("abcd"), TrainingParameters(ld=3, lr=0.01)
    )
    anomalies = (
        flagged_df.where("is_anomaly").orderBy(F.desc("anomaly_score")).collect()
    )
    assert (len(anomalies), anomalies[0].id) == (10, -1)


def test_approximate_thresholds_are_within_rank_error_bound(spark, medium_data):
    scored_pdf = recon.anomaly_scores(spark, medium_data).toPandas()
    scores_by_period = {
        "all": scored_pdf,
        **dict(list(scored_pdf.groupby(scored_pdf.window_start.dt.strftime("%F")))),
    }
    estimates = recon.anomaly_threshold_approx(spark, medium_data).collect()
    assert {row.period: row.n_windows for row in estimates} == {
        period: len(pdf) for period, pdf in scores_by_period.items()
    }
    for period, n, threshold in estimates:
        sorted_scores = sorted(scores_by_period[period].anomaly_score)
        min_rank = max(math.floor(0.989 * n) - 1, 0)
        max_rank = min(math.ceil(0.991 * n), n - 1)
        assert sorted_scores[min_rank] <= threshold <= sorted_scores[max_rank]
