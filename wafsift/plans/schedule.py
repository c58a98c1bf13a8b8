"""Scheduled runs: detector orchestration, input time ranges and coverage gaps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wafsift.inputs import Inputs
from wafsift.jobs.detection import run_detectors
from wafsift.jobs.investigation import investigate
from wafsift.operators.runs import (
    closed_window_traffic,
    count_logs_per_range,
    missed_by_polling,
)
from wafsift.plans import DEFAULT_AS_OF, DEFAULT_RANGE, Data
from wafsift.sources.workspace import new_folder


def run_all_detectors(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run all three detectors for `as_of` and return the size of each stored output."""
    return run_detectors(
        Inputs.of(spark, data), as_of, output or new_folder(spark, "detectors")
    ).rows


def ad_hoc_detection_job(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    time_range: tuple[datetime, datetime] = DEFAULT_RANGE,
) -> DataFrame:
    """Return findings in `time_range` using a 0.8 forest threshold and a p95 anomaly threshold."""
    inputs = Inputs.of(spark, data)
    output = output or new_folder(spark, "investigation")
    result = investigate(
        inputs, *time_range, output, forest_threshold=0.8, percentile=95
    )
    return result.rows.drop("model_version", "settings")


def run_time_ranges(spark: SparkSession, data: Data) -> DataFrame:
    """Return each run's input time range and the number of logs in it."""
    inputs = Inputs.of(spark, data)
    return count_logs_per_range(inputs.table("job_runs"), inputs.logs()).select(
        "run_id",
        "range_kind",
        "job_name",
        "range_start",
        "range_end",
        "end_included",
        "n_logs",
    )


def last_closed_windows(spark: SparkSession, data: Data) -> DataFrame:
    """Return each run's latest closed reporting window, with its file label and traffic."""
    inputs = Inputs.of(spark, data)
    return closed_window_traffic(inputs.table("job_runs"), inputs.logs())


def polling_missed_logs(spark: SparkSession, data: Data) -> DataFrame:
    """Return the logs missed by ten-minute polling, with the reason for each."""
    inputs = Inputs.of(spark, data)
    logs = inputs.logs().select("log_id", "ts", "ingested_at", "client_ip")
    return missed_by_polling(inputs.table("job_runs"), logs)
