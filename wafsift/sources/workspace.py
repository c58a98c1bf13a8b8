"""Intermediate results on the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wafsift.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, made ready for checkpoints.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR, None) or checkpoint_dir
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="wafsift-")
    if checkpoint_dir is None:
        context.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint, so plans that reuse it do not recompute it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and evaluate the named aggregates in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet to a staging folder, deleted on application exit, and read it back.

    Unlike a checkpoint, this supports column pruning and gives Spark size statistics.
    """
    spark = df.sparkSession
    folder = new_folder(spark, "staged")
    df.write.parquet(folder, compression="zstd")
    files.delete_on_exit(spark, folder)
    return spark.read.schema(df.schema).parquet(folder)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, e.g. of model parameters, that needs no Python task to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
