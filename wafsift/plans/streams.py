"""Streaming queries that process all available input and return their stored results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wafsift.inputs import Inputs
from wafsift.jobs.series import train_series_model
from wafsift.plans import DEFAULT_SERIES_AS_OF, Data
from wafsift.sources.tables import Table
from wafsift.sources.workspace import new_folder
from wafsift.streaming import detection, ingest, refresh, series, windows


def _run_stream(
    start, spark: SparkSession, data: Data, output: str | None
) -> DataFrame:
    return start(Inputs.of(spark, data), output or new_folder(spark, "stream")).wait()


def stream_log_ingest(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Ingest a stream of raw documents into the typed log table."""
    return _run_stream(ingest.start_log_ingest, spark, data, output)


def stream_traversal_detection(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Classify each incoming log with the signature rule and the stored forest."""
    return _run_stream(detection.start_traversal_detection, spark, data, output)


def stream_behavior_windows(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Maintain live behaviour windows, updating them with late-arriving logs."""
    return _run_stream(windows.start_live_windows, spark, data, output)


def stream_closed_windows(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Aggregate on-time logs into behaviour windows and emit each window once when it closes."""
    return _run_stream(windows.start_closed_windows, spark, data, output)


def stream_anomaly_scores(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Score each active-site window when it closes and flag it using the stored threshold."""
    return _run_stream(windows.start_anomaly_scoring, spark, data, output)


def stream_vps_detection(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Emit each active-site client once per ten minutes, with its user ID and hosting flag."""
    return _run_stream(detection.start_vps_detection, spark, data, output)


def stream_enriched_logs(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Enrich incoming active-site logs with network owner, hosting flag and user ID."""
    return _run_stream(detection.start_enrichment, spark, data, output)


def stream_alerts(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write each traversal finding to exactly one alert payload and read the findings back."""
    return _run_stream(detection.start_alerts, spark, data, output)


def stream_model_refresh(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Detect traversal and reconnaissance using the latest models available at each micro-batch."""
    return _run_stream(refresh.start_refreshing_detection, spark, data, output)


def stream_series_detection(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    as_of: datetime = DEFAULT_SERIES_AS_OF,
) -> DataFrame:
    """Score each hour of a streaming time series with a model trained on data before `as_of`."""
    inputs = Inputs.of(spark, data)
    output = output or new_folder(spark, "stream")
    model_path = f"{output}/models"
    if not Table(spark, model_path).exists():
        train_series_model(inputs, as_of, model_path)
    return series.start_series_detection(inputs, output, model=model_path).wait()
