"""Training and tuning the autoencoder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafsift.functions.time import timestamp_literal
from wafsift.inputs import Inputs
from wafsift.jobs import autoencoder_training as jobs
from wafsift.jobs.series import SERIES_TRAINING_PARAMS, score_series, train_series_model
from wafsift.operators.readings import READING_KEY, READING_METRICS, reading_windows
from wafsift.plans import DEFAULT_AS_OF, DEFAULT_SERIES_AS_OF, Data
from wafsift.sources.workspace import new_folder


def recon_training_job(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Tune, train and save an autoencoder, then score and flag the training day's windows."""
    output = output or new_folder(spark, "recon-training")
    return jobs.train_recon_detector(Inputs.of(spark, data), as_of, output).rows


def autoencoder_train(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Train an autoencoder on all windows of active sites and return its weights."""
    output = output or new_folder(spark, "autoencoder")
    return jobs.train_autoencoder(Inputs.of(spark, data), output).rows


def autoencoder_tune(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Tune the latent dimension and learning rate with cross-validation and return all trials."""
    output = output or new_folder(spark, "autoencoder-search")
    return jobs.search_autoencoder_parameters(Inputs.of(spark, data), output).rows


def autoencoder_normal_baseline(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Score all windows with an autoencoder trained only on windows without findings."""
    output = output or new_folder(spark, "normal-baseline")
    return jobs.train_normal_baseline(Inputs.of(spark, data), output).rows


def autoencoder_warm_start(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Resume training the latest saved autoencoder and return the loss per epoch."""
    output = output or new_folder(spark, "warm-start")
    return jobs.warm_start_autoencoder(Inputs.of(spark, data), output).rows


def event_series_anomalies(spark: SparkSession, data: Data) -> DataFrame:
    """Run the autoencoder detector on the events table to flag anomalous hours per event type."""
    windows = reading_windows(Inputs.of(spark, data).table("events"))
    return jobs.flag_anomalous_rows(
        windows, READING_KEY, READING_METRICS, SERIES_TRAINING_PARAMS
    )


def series_model_job(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    as_of: datetime = DEFAULT_SERIES_AS_OF,
) -> DataFrame:
    """Train and save a time series model on the hours before `as_of`, then score all hours."""
    inputs = Inputs.of(spark, data)
    output = output or new_folder(spark, "series")
    train_series_model(inputs, as_of, f"{output}/models")
    scored = score_series(inputs, f"{output}/models", f"{output}/scores").rows
    phase = F.when(F.col("window_start") < timestamp_literal(as_of), "train").otherwise(
        "new"
    )
    score_cols = scored.drop(*READING_KEY, *READING_METRICS).columns
    return scored.select(*READING_KEY, phase.alias("phase"), *score_cols)
