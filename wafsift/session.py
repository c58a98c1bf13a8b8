"""Spark session defaults and the size thresholds used to select execution plans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

SEED = 42

BROADCAST_BYTES = "spark.wafsift.broadcastBytes"
ROWS_PER_TASK = "spark.wafsift.rowsPerTask"
STREAM_SALTS = "spark.wafsift.streamSalts"

# JSON objects may contain duplicate keys, and Spark has no per-call option to allow them.
DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    DUPLICATE_JSON_KEYS: "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, applying `overrides` on top of the library defaults."""
    conf = SparkConf().setAll(list({**_DEFAULTS, **(overrides or {})}.items()))
    return SparkSession.builder.appName("wafsift").config(conf=conf).getOrCreate()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES, str(256 * 2**20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


def stream_salts(spark: SparkSession) -> int:
    """Return the number of salts per key for streams, where skew cannot be measured up front."""
    num_salts = int(spark.conf.get(STREAM_SALTS, "16"))
    if num_salts < 1:
        raise ValueError(f"{STREAM_SALTS} must be positive")
    return num_salts
