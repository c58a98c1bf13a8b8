"""Train an anomaly detection model on another time series and score its new readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafsift.functions.time import timestamp_literal
from wafsift.inputs import Inputs
from wafsift.jobs import JobResult
from wafsift.jobs.autoencoder_training import calibrate_threshold
from wafsift.models.autoencoder import (
    Autoencoder,
    load_autoencoder,
    save_autoencoder,
    with_anomaly_score,
    with_reconstruction,
)
from wafsift.models.autoencoder_training import (
    SHARD_ROWS,
    Shards,
    TrainingParameters,
    fit_autoencoder,
)
from wafsift.models.scaling import Scaling
from wafsift.models.versions import ModelError
from wafsift.operators.readings import READING_KEY, READING_METRICS, reading_windows
from wafsift.sources.tables import Table
from wafsift.sources.workspace import materialize

SERIES_TRAINING_PARAMS = TrainingParameters(ld=3)


def train_series_model(
    inputs: Inputs, as_of: datetime, output: str, shard_rows: int = SHARD_ROWS
) -> JobResult:
    """Train and save an autoencoder on the hourly metrics of events before `as_of`.

    `output` is a table of model versions. Each version stores its metric names, scaling bounds,
    weights and threshold (the 99th percentile of its training scores).
    """
    inputs.require("events")
    history_df = inputs.table("events").filter(F.col("ts") < timestamp_literal(as_of))
    hourly_df = materialize(reading_windows(history_df))
    scaling = Scaling.fit(hourly_df, READING_METRICS)
    if scaling is None:
        raise ModelError(f"there are no readings before {as_of} to train on")
    model = fit_autoencoder(
        Shards(hourly_df, READING_KEY, scaling, shard_rows), SERIES_TRAINING_PARAMS
    )
    scored_df = materialize(with_anomaly_score(hourly_df, model))
    model = save_autoencoder(
        Table(inputs.spark, output), calibrate_threshold(model, scored_df)
    )
    return JobResult(
        scored_df, {"model_version": model.version, "threshold": model.threshold}
    )


def load_series_model(
    spark: SparkSession, model: str, threshold: float | None
) -> Autoencoder:
    """Load the latest version from the table at `model`, optionally overriding its threshold."""
    model_table = Table(spark, model)
    if not model_table.exists():
        raise ModelError(f"no model is stored at {model}")
    return load_autoencoder(model_table.read(), READING_METRICS).with_threshold(
        threshold
    )


def flag_anomalous_hours(hourly_df: DataFrame, model: Autoencoder) -> DataFrame:
    """Add `anomaly_score`, the model's `threshold` and `is_anomaly`."""
    scored_df = with_anomaly_score(hourly_df, model).withColumn(
        "threshold", F.lit(model.threshold)
    )
    return scored_df.selectExpr("*", "anomaly_score > threshold AS is_anomaly")


def score_series(
    inputs: Inputs, model: str, output: str, threshold: float | None = None
) -> JobResult:
    """Score the hourly metrics of all events with a saved model, without retraining."""
    inputs.require("events")
    latest_model = load_series_model(inputs.spark, model, threshold)
    hourly_df = with_reconstruction(
        reading_windows(inputs.table("events")), latest_model
    )
    output_table = Table(inputs.spark, output)
    output_table.replace(flag_anomalous_hours(hourly_df, latest_model))
    summary = {
        "model_version": latest_model.version,
        "threshold": latest_model.threshold,
    }
    return JobResult(
        output_table.read(), {**summary, "written_to": output_table.paths()}
    )
