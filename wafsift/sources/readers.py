"""Batch and streaming readers. Every read uses an explicit schema and fails on corrupt files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wafsift.sources import files
from wafsift.sources.schemas import LOG_FIELDS, SCHEMAS
from wafsift.sources.tables import STRICT_READ, Table

_OPTIONS = {**STRICT_READ, "mode": "FAILFAST"}


def is_output_table(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is the root of a `Table`, whose commit record lists its live files."""
    return not files.is_file(spark, path) and Table(spark, path).exists()


def read_table(
    spark: SparkSession, path: str, schema: str | None, file_format: str = "parquet"
) -> DataFrame:
    """Read plain files or a `Table` written by one of this library's jobs."""
    if is_output_table(spark, path):
        return Table(spark, path).read()
    return spark.read.options(**_OPTIONS).load(path, file_format, schema)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream files as they arrive in a directory, or read a single file as a stream.

    `options` are passed to Spark's file source, e.g. `maxBytesPerTrigger` to limit batch size.
    """
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so convert the file name to a glob.
        parent_dir, sep, file_name = path.rpartition("/")
        path = f"{parent_dir}{sep}{{{file_name}}}"
    return spark.readStream.options(**_OPTIONS, **options).load(
        path, file_format, schema
    )


def flatten_logs(documents: DataFrame) -> DataFrame:
    """Flatten nested log documents into the columns that all operators expect.

    `host_name` is the first element of `host_names`. `log_date` is the date of `ts`; if the files
    are partitioned by it, time filters benefit from partition pruning.
    """
    is_partitioned = "log_date" in documents.columns
    return documents.selectExpr(
        "log_id",
        "log_date" if is_partitioned else "date(ts) AS log_date",
        "ts",
        "ingested_at",
        "get(host.name, 0) AS host_name",
        *(f"{field} AS {column}" for column, field in LOG_FIELDS.items()),
    )


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read flattened logs from nested Parquet documents or from the ingested log table."""
    logs = read_table(spark, path, SCHEMAS["waf_logs"])
    return logs if "host_names" in logs.columns else flatten_logs(logs)
