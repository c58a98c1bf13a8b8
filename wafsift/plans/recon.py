"""Reconnaissance detection: behaviour windows scored by the stored autoencoder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafsift.inputs import Inputs
from wafsift.jobs.backfill import backfill_recon
from wafsift.jobs.detection import run_recon_detection
from wafsift.models.autoencoder import (
    compare_versions,
    load_all_autoencoders,
    reconstruction_errors,
    scaling_drift,
    with_anomaly_flag,
)
from wafsift.operators.anomalies import (
    merge_into_episodes,
    flagged_top_scores,
    highest_scores,
)
from wafsift.operators.behavior import METRICS, WINDOW_KEY, behavior_windows
from wafsift.operators.percentiles import (
    ALERT_PERCENTILE,
    SKETCH_ACCURACY,
    flag_top_scores,
)
from wafsift.plans import DEFAULT_AS_OF, Data
from wafsift.sources.workspace import new_folder


def _windows(inputs: Inputs) -> DataFrame:
    windows = behavior_windows(inputs.logs(), inputs.sites())
    return windows.selectExpr("*", "date(window_start) AS log_date")


def _score_windows(inputs: Inputs, top_metric: bool = False) -> DataFrame:
    return with_anomaly_flag(_windows(inputs), inputs.autoencoder(), top_metric)


def recon_detection_job(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Score the first five minutes of the day before `as_of` and flag the top 1% of windows."""
    output = output or new_folder(spark, "recon-detection")
    return run_recon_detection(Inputs.of(spark, data), as_of, output).rows


def recon_detection_backfill(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Backfill anomaly flags, thresholding each five-minute period at its own 99th percentile."""
    return backfill_recon(
        Inputs.of(spark, data), output or new_folder(spark, "recon-backfill")
    ).rows


def anomaly_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Score all active-site windows with the latest model and flag them using its threshold."""
    scored = _score_windows(Inputs.of(spark, data))
    return scored.select(*WINDOW_KEY, "model_version", "anomaly_score", "is_anomaly")


def autoencoder_reconstruction(spark: SparkSession, data: Data) -> DataFrame:
    """Return the latest model's reconstructed value and error for each window and metric."""
    inputs = Inputs.of(spark, data)
    return reconstruction_errors(_windows(inputs), inputs.autoencoder(), WINDOW_KEY)


def anomaly_threshold(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the exact p99 score and count windows flagged by it and by the stored threshold."""
    scores = _score_windows(Inputs.of(spark, data)).selectExpr(
        "anomaly_score", "is_anomaly AS by_stored"
    )
    return flag_top_scores(scores).agg(
        F.count("*").alias("n_windows"),
        F.max("threshold").alias("threshold"),
        F.count_if("is_anomaly").alias("n_flagged"),
        F.count_if("by_stored").alias("n_flagged_stored"),
    )


def anomaly_threshold_approx(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the approximate p99 score per day and overall ("all") in a single pass."""
    period_scores = _score_windows(Inputs.of(spark, data)).selectExpr(
        "anomaly_score", "explode(array(string(log_date), 'all')) AS period"
    )
    return period_scores.groupBy("period").agg(
        F.count("*").alias("n_windows"),
        F.percentile_approx("anomaly_score", ALERT_PERCENTILE, SKETCH_ACCURACY).alias(
            "threshold"
        ),
    )


def top_anomalies(spark: SparkSession, data: Data) -> DataFrame:
    """Return the ten highest-scoring windows across all dates, with their metrics."""
    columns = [*WINDOW_KEY, *METRICS, "anomaly_score"]
    scored = _score_windows(Inputs.of(spark, data)).select(*columns)
    return flagged_top_scores(scored).select("score_rank", *columns, "is_anomaly")


def top_anomalies_per_site(spark: SparkSession, data: Data) -> DataFrame:
    """Return the top ten windows by score per active site and day, with their dominant metric."""
    scored = _score_windows(Inputs.of(spark, data), top_metric=True)
    partition_cols = ["host_name", "log_date"]
    return highest_scores(scored, per=partition_cols).select(
        *partition_cols,
        "score_rank",
        "client_ip",
        "window_start",
        "anomaly_score",
        "is_anomaly",
        "top_metric",
    )


def anomaly_episodes(spark: SparkSession, data: Data) -> DataFrame:
    """Merge consecutive anomalous windows into episodes per client and site."""
    return merge_into_episodes(
        _score_windows(Inputs.of(spark, data)).filter("is_anomaly")
    )


def scaler_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Measure each metric's daily drift outside the latest model's scaling range."""
    inputs = Inputs.of(spark, data)
    return scaling_drift(_windows(inputs), inputs.autoencoder().scaling, "log_date")


def autoencoder_version_comparison(spark: SparkSession, data: Data) -> DataFrame:
    """Report each stored autoencoder's anomalies and their overlap with the latest version's."""
    inputs = Inputs.of(spark, data)
    models = load_all_autoencoders(inputs.table("autoencoder_models"))
    return compare_versions(_windows(inputs), models)
