"""Jobs that train autoencoders. They keep their versions in `<output>/autoencoder_models`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.functions.predicates import is_finding
from wafsift.functions.time import format_timestamp
from wafsift.inputs import Inputs
from wafsift.jobs import JobResult
from wafsift.models.autoencoder import (
    Autoencoder,
    load_autoencoder,
    parameter_table,
    save_autoencoder,
    with_anomaly_score,
)
from wafsift.models.autoencoder_training import (
    SHARD_ROWS,
    TRIALS,
    Shards,
    TrainingParameters,
    continue_training,
    fit_autoencoder,
    fit_autoencoder_resumably,
    tune_autoencoder,
)
from wafsift.models.scaling import Scaling
from wafsift.models.versions import ModelError
from wafsift.operators.anomalies import summarize_top_scores
from wafsift.operators.behavior import METRICS, WINDOW_KEY, behavior_windows
from wafsift.operators.percentiles import exact_percentile, flag_top_scores
from wafsift.operators.sampling import draw_sample
from wafsift.operators.time_ranges import RECON_TRAINING
from wafsift.sources import files
from wafsift.sources.csv import write_csv
from wafsift.sources.tables import Table
from wafsift.sources.workspace import materialize, create_local_dataframe


def get_autoencoder_store(inputs: Inputs, output: str) -> Table:
    """The stored models below `output`. Detection can take this path as `autoencoder_models`."""
    return Table(inputs.spark, f"{output}/autoencoder_models")


def _load_active_windows(inputs: Inputs) -> DataFrame:
    return materialize(behavior_windows(inputs.logs(), inputs.sites()))


def _build_scaled_shards(windows_df: DataFrame, shard_rows: int) -> Shards:
    scaling = Scaling.fit(windows_df, METRICS)
    if scaling is None:
        raise ModelError("there are no behaviour windows of active sites to train on")
    return Shards(windows_df, WINDOW_KEY, scaling, shard_rows)


def _build_tuning_shards(windows_df: DataFrame, shard_rows: int) -> Shards:
    sample_df = materialize(draw_sample(windows_df, WINDOW_KEY).filter("in_sample"))
    return _build_scaled_shards(sample_df, shard_rows)


def calibrate_threshold(model: Autoencoder, scored_df: DataFrame) -> Autoencoder:
    """Return a copy of `model` with its threshold at the 99th percentile of materialized scores."""
    return replace(
        model, threshold=exact_percentile(scored_df, "anomaly_score").first().threshold
    )


def train_recon_detector(
    inputs: Inputs,
    as_of: datetime,
    output: str,
    trials: int = TRIALS,
    shard_rows: int = SHARD_ROWS,
) -> JobResult:
    """Tune, train and save an autoencoder on one day of logs, then flag that day's anomalies.

    The training day is ten days before `as_of`. Scaling, hyperparameter search and the final fit
    use a 10% sample of its windows. The threshold is the 99th percentile score across all of its
    windows. Reports are written to `<output>/reports/<version>`.
    """
    logs_df = RECON_TRAINING.select(inputs.logs(), as_of)
    windows_df = materialize(behavior_windows(logs_df, inputs.sites()))
    sample_shards = _build_tuning_shards(windows_df, shard_rows)
    best_params, trials_df = tune_autoencoder(sample_shards, trials)
    model = fit_autoencoder(sample_shards, best_params)
    scored_df = materialize(with_anomaly_score(windows_df, model))
    model = save_autoencoder(
        get_autoencoder_store(inputs, output), calibrate_threshold(model, scored_df)
    )

    result_df = scored_df.withColumn(
        "window_start", format_timestamp(F.col("window_start"))
    ).select(
        *windows_df.columns,
        F.lit(best_params.ld).alias("best_ld"),
        F.lit(best_params.lr).alias("best_lr"),
        "anomaly_score",
        (F.col("anomaly_score") > model.threshold).alias("is_anomaly"),
    )
    summary = {
        "model_version": model.version,
        "threshold": model.threshold,
        "highest_scores": summarize_top_scores(result_df),
    }
    report_dir = f"{output}/reports/{model.version}"
    write_csv(result_df, f"{report_dir}/windows")
    write_csv(trials_df.coalesce(1), f"{report_dir}/trials")
    files.write_json(
        inputs.spark, f"{report_dir}/best_parameters.json", asdict(best_params)
    )
    files.write_json(inputs.spark, f"{report_dir}/summary.json", summary)
    return JobResult(result_df, summary)


def search_autoencoder_parameters(
    inputs: Inputs, output: str, trials: int = TRIALS, shard_rows: int = SHARD_ROWS
) -> JobResult:
    """Cross-validate on a tenth of all windows, adding the winner to `<output>/best_parameters`."""
    sample_shards = _build_tuning_shards(
        behavior_windows(inputs.logs(), inputs.sites()), shard_rows
    )
    best_params, trials_df = tune_autoencoder(sample_shards, trials)
    files.Journal(inputs.spark, f"{output}/best_parameters").append(asdict(best_params))
    return JobResult(trials_df, {"best_parameters": asdict(best_params)})


def train_autoencoder(
    inputs: Inputs,
    output: str,
    parameters: TrainingParameters = TrainingParameters(),
    shard_rows: int = SHARD_ROWS,
) -> JobResult:
    """Train an autoencoder with fixed hyperparameters on all windows of active sites.

    An interrupted run resumes after its last completed epoch. Returns the saved model's weights.
    """
    windows_df = _load_active_windows(inputs)
    model, losses = fit_autoencoder_resumably(
        _build_scaled_shards(windows_df, shard_rows), f"{output}/progress", parameters
    )
    scores_df = materialize(
        with_anomaly_score(windows_df, model).select("anomaly_score")
    )
    store = get_autoencoder_store(inputs, output)
    model = save_autoencoder(store, calibrate_threshold(model, scores_df))
    summary = {
        "model_version": model.version,
        "parameters": asdict(parameters),
        "epoch_losses": losses,
    }
    files.write_json(
        inputs.spark, f"{output}/reports/{model.version}/summary.json", summary
    )
    return JobResult(
        parameter_table(inputs.spark, load_autoencoder(store.read())), summary
    )


def train_normal_baseline(
    inputs: Inputs,
    output: str,
    parameters: TrainingParameters = TrainingParameters(),
    shard_rows: int = SHARD_ROWS,
) -> JobResult:
    """Train on windows with no firewall findings, then flag anomalies across all windows."""
    is_normal = (F.count_if(is_finding()) == 0).alias("is_normal")
    windows_df = materialize(
        behavior_windows(inputs.logs(), inputs.sites(), also=[is_normal])
    )
    normal_df = windows_df.filter("is_normal")
    scaling = Scaling.fit(normal_df, METRICS)
    if scaling is None:
        scored_df = normal_df.withColumn("anomaly_score", F.lit(0.0))
        threshold = None
        version = None
    else:
        model = fit_autoencoder(
            Shards(normal_df, WINDOW_KEY, scaling, shard_rows), parameters
        )
        scored_df = materialize(with_anomaly_score(windows_df, model).drop(*METRICS))
        model = calibrate_threshold(model, scored_df.filter("is_normal"))
        threshold = model.threshold
        version = save_autoencoder(get_autoencoder_store(inputs, output), model).version
    result_df = scored_df.withColumn(
        "threshold", F.lit(threshold).cast("double")
    ).selectExpr(
        *WINDOW_KEY,
        "is_normal",
        "anomaly_score",
        "threshold",
        "anomaly_score > threshold AS is_anomaly",
    )
    return JobResult(result_df, {"model_version": version, "threshold": threshold})


def warm_start_autoencoder(inputs: Inputs, output: str, epochs: int = 20) -> JobResult:
    """Continue training the latest model on all windows, and save it as a new version.

    The scaling bounds and threshold are preserved. Returns the loss curve for epochs 0 to `epochs`.
    """
    model, losses, version = inputs.autoencoder(), [], None
    shards = Shards(_load_active_windows(inputs), WINDOW_KEY, model.scaling)
    if shards.n_rows:
        model, losses = continue_training(shards, model, f"{output}/progress", epochs)
        version = save_autoencoder(get_autoencoder_store(inputs, output), model).version
    loss_curve = [(epoch, shards.n_rows, loss) for epoch, loss in enumerate(losses)]
    loss_df = create_local_dataframe(
        inputs.spark, loss_curve, "epoch int, n_windows bigint, loss double"
    )
    return JobResult(loss_df, {"model_version": version, "losses": losses})


def flag_anomalous_rows(
    df: DataFrame,
    id_columns: Sequence[str],
    feature_columns: Sequence[str],
    parameters: TrainingParameters = TrainingParameters(),
) -> DataFrame:
    """Fit an autoencoder on numeric `feature_columns`, score each row and flag the top 1%."""
    df = materialize(df)
    scaling = Scaling.fit(df, feature_columns)
    if scaling is None:
        return df.withColumns({"anomaly_score": F.lit(0.0), "is_anomaly": F.lit(False)})
    model = fit_autoencoder(Shards(df, id_columns, scaling), parameters)
    return flag_top_scores(with_anomaly_score(df, model)).drop("threshold")
