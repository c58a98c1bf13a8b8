"""Findings from all detectors, updated incrementally as the log table is corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.concurrency import run_concurrently
from wafsift.detectors import with_traversal_verdicts
from wafsift.inputs import Inputs
from wafsift.models.autoencoder import with_anomaly_flag
from wafsift.operators.behavior import WINDOW_KEY, behavior_windows, assign_windows
from wafsift.operators.upsert import ChangedKeys, rewrite_keys
from wafsift.sources.tables import Batch, Table
from wafsift.stores.logs import LogStore
from wafsift.stores.windows import (
    add_time_partition_columns,
    get_affected_windows,
    create_window_table,
)

_IMPORT_BATCH = Batch("import")
_VERDICT_COLUMNS = (
    "total_requests",
    "distinct_urls",
    "rule_hits",
    "forest_hits",
    "anomaly_score",
    "is_anomaly",
    "is_vps",
)


class FindingStore:
    """A `LogStore` at `root`, plus the verdicts for each active-site window in `<root>/findings`.

    Before a batch changes any log, the windows that gain or lose logs are recorded in `<root>/due`.
    This write-ahead log lets an interrupted run recover which findings to recompute.
    """

    def __init__(self, inputs: Inputs, root: str):
        spark = inputs.spark
        self.logs = LogStore(spark, root)
        self._findings = create_window_table(spark, f"{root}/findings")
        self._due = Table(spark, f"{root}/due")
        self._sites, self._hosting, self._forest, self._autoencoder = run_concurrently(
            spark, inputs.sites, inputs.hosting, inputs.forest, inputs.autoencoder
        )

    def import_logs(self, logs: DataFrame) -> None:
        """Bootstrap the store from a log archive. Calls after the first successful one are no-ops."""
        if not self._findings.has_applied(_IMPORT_BATCH):
            self.logs.import_logs(logs)
            self._findings.replace(
                self._detect(self.logs.table.read()), batches=[_IMPORT_BATCH]
            )

    def ingest(self, deliveries: DataFrame) -> None:
        """Merge deliveries into the logs, then recompute or delete the affected findings."""
        self.logs.ingest(deliveries, before_write=self._note_due)
        affected_windows = get_affected_windows(self._due.read(), WINDOW_KEY)
        rewrite_keys(
            self._findings,
            affected_windows,
            affected_windows.among(self._detect(self._logs_of(affected_windows))),
        )
        self._due.replace(self._due.read().filter(F.lit(False)))
        self._due.drop_own_unused()

    def _note_due(self, logs: DataFrame) -> None:
        self._due.append(assign_windows(logs).select(*WINDOW_KEY).distinct())

    def _logs_of(self, windows: ChangedKeys) -> DataFrame:
        """Read the stored logs for `windows`, possibly including other complete windows.

        Each log appears once per matching window with `host_names` narrowed to that window's host,
        so it cannot create additional windows downstream.
        """
        logs = windows.likely_among(assign_windows(windows.near(self.logs.table)))
        return logs.withColumn("host_names", F.array("host_name"))

    def _detect(self, logs: DataFrame) -> DataFrame:
        hit_counts = [
            F.sum("dir_trav_prediction").alias("rule_hits"),
            F.sum("forest_prediction").alias("forest_hits"),
        ]
        scored_logs = with_traversal_verdicts(logs, self._forest)
        windows = behavior_windows(scored_logs, self._sites, also=hit_counts)
        flagged = self._hosting.attach(with_anomaly_flag(windows, self._autoencoder))
        return add_time_partition_columns(
            flagged.select(*WINDOW_KEY, *_VERDICT_COLUMNS)
        )

    def read(self) -> DataFrame:
        """Read all findings, flagged or not."""
        return self._findings.read().select(*WINDOW_KEY, *_VERDICT_COLUMNS)
