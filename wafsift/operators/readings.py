"""Hourly metrics for generic sensor-style readings, used as features for the same autoencoder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.functions.time import floor_time

READING_KEY = ("event_type", "window_start")
READING_METRICS = ("n_readings", "n_users", "value_mean", "value_min", "value_max")


def aggregate_readings(events: DataFrame, minutes: int = 60) -> DataFrame:
    """Pre-aggregate readings with a timestamp and finite value by `event_type`, window and user."""
    valid_events = events.filter(
        "ts IS NOT NULL AND event_type IS NOT NULL AND abs(value) < double('inf')"
    )
    window_start = floor_time(F.col("ts"), minutes).alias("window_start")
    return valid_events.groupBy("event_type", window_start, "user_id").agg(
        F.count("*").alias("n_readings"),
        F.sum("value").alias("value_sum"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
    )


def windows_from_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates from any number of batches into each window's `READING_METRICS`."""
    return partial_aggregates.groupBy(*READING_KEY).agg(
        F.sum("n_readings").alias("n_readings"),
        F.count_distinct("user_id").alias("n_users"),
        (F.sum("value_sum") / F.sum("n_readings")).alias("value_mean"),
        F.min("value_min").alias("value_min"),
        F.max("value_max").alias("value_max"),
    )


def reading_windows(events: DataFrame, minutes: int = 60) -> DataFrame:
    """Compute the `READING_METRICS` for each `event_type` and window."""
    return windows_from_aggregates(aggregate_readings(events, minutes))
