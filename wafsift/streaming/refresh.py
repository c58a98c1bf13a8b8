"""Detection streams that reload newly saved models and site lists without a restart."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Generic, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.detectors import detect_traversal
from wafsift.inputs import Inputs
from wafsift.models.versions import ModelError
from wafsift.operators.behavior import behavior_windows
from wafsift.sources import files
from wafsift.sources.tables import Batch, Table
from wafsift.streaming.runner import StreamHandle, for_each_batch
from wafsift.streaming.windows import aggregate_closed_windows, score_windows

_log = logging.getLogger(__name__)

Loaded = TypeVar("Loaded")


class ReloadingCache(Generic[Loaded]):
    """Caches a value loaded from an input table and reloads it when the table's files change.

    A malformed new model does not stop a running stream: the last valid model stays in use.
    """

    def __init__(self, inputs: Inputs, table: str, load_fn: Callable[[], Loaded]):
        self._inputs = inputs
        self._table = table
        self._load = load_fn
        self._seen = self._file_stamps()
        self._value = load_fn()

    def _file_stamps(self) -> dict[str, tuple[int, int]]:
        paths = self._inputs.table(self._table).inputFiles()
        return {
            path: files.get_mtime_and_size(self._inputs.spark, path) for path in paths
        }

    def current(self) -> Loaded:
        """Return the cached value, reloading it first if the table's files have changed."""
        file_stats = self._file_stamps()
        if file_stats != self._seen:
            try:
                self._value = self._load()
            except ModelError as error:
                _log.warning("keeping the previous %s: %s", self._table, error)
            self._seen = file_stats
        return self._value


def start_refreshing_detection(
    inputs: Inputs, output: str, interval: str | None = None
) -> StreamHandle:
    """Run traversal and reconnaissance detection with the latest models and sites for each batch.

    Predictions are written with their model version to `<output>/traversal/rows` and
    `<output>/recon/rows`. Windows are scored only when they close, so open windows are preserved
    across a reload. The result is the union of both tables.
    """
    forest_cache = ReloadingCache(inputs, "forest_trees", inputs.forest)
    autoencoder_cache = ReloadingCache(inputs, "autoencoder_models", inputs.autoencoder)
    sites_cache = ReloadingCache(inputs, "admin_pages", inputs.sites)
    traversal_table = Table(inputs.spark, f"{output}/traversal/rows")
    recon_table = Table(inputs.spark, f"{output}/recon/rows")

    def process_traversal_batch(logs: DataFrame, batch: Batch) -> None:
        forest = forest_cache.current()
        predictions = detect_traversal(logs, forest)
        traversal_table.append(
            predictions.withColumn("model_version", F.lit(forest.version)), batch
        )

    def score_recon_windows(logs: DataFrame) -> DataFrame:
        return score_windows(
            behavior_windows(logs, sites_cache.current()), autoencoder_cache.current()
        )

    def read_results() -> DataFrame:
        common_columns = ["client_ip", "host_name", "window_start", "model_version"]
        traversal_df = traversal_table.read().selectExpr(
            "'traversal' AS detector",
            "log_id",
            *common_columns,
            "dir_trav_prediction = 1 OR forest_prediction = 1 AS is_flagged",
        )
        recon_df = recon_table.read().selectExpr(
            "'recon' AS detector",
            *common_columns,
            "is_anomaly AS is_flagged",
            "anomaly_score",
        )
        return traversal_df.unionByName(recon_df, allowMissingColumns=True)

    logs = inputs.log_stream()
    traversal_input = logs.select(
        "log_id", "ts", "url_path", "country", "host_name", "client_ip"
    )
    queries = [
        for_each_batch(
            traversal_input, f"{output}/traversal", process_traversal_batch, interval
        ),
        *aggregate_closed_windows(
            inputs, f"{output}/recon", recon_table, score_recon_windows, interval
        ).queries,
    ]
    return StreamHandle(queries, read_results)
