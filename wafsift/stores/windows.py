"""Incremental window aggregates that remain exact with arbitrarily late data."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wafsift.concurrency import repartition_by_row_count, run_concurrently
from wafsift.functions.time import TIME_SLOT_COLUMN, time_slot
from wafsift.operators.behavior import (
    DISTINCT_METRICS,
    METRICS,
    WINDOW_KEY,
    exact_distinct_metrics,
    assign_windows,
    metrics_from_totals,
    partial_totals,
)
from wafsift.operators.upsert import ChangedKeys, rewrite_keys
from wafsift.sources.tables import FOLDER_COLUMN, Batch, Table
from wafsift.sources.workspace import materialize_with_metrics


def create_window_table(spark: SparkSession, root: str) -> Table:
    """Create a table for rows with the columns added by `add_time_partition_columns`."""
    return Table(spark, root, day_column="log_date", sort_column=TIME_SLOT_COLUMN)


def add_time_partition_columns(windows: DataFrame) -> DataFrame:
    """Add date and time slot columns derived from `window_start`."""
    start = F.col("window_start")
    return windows.withColumns(
        {"log_date": start.cast("date"), TIME_SLOT_COLUMN: time_slot(start)}
    )


class AffectedWindows(ChangedKeys):
    """Changed keys of a window table. `sizes` holds each window's key and row `count`."""

    def __init__(self, sizes: DataFrame, days: Collection[str]):
        super().__init__(
            add_time_partition_columns(sizes).drop("count", "log_date"),
            days,
            TIME_SLOT_COLUMN,
        )
        self.sizes = sizes


def get_affected_windows(df: DataFrame, key: Sequence[str]) -> AffectedWindows:
    """Return the window keys in `df`, for lookup in a window table."""
    days = F.expr("collect_set(string(date(window_start)))")
    sizes, metrics = materialize_with_metrics(df.groupBy(*key).count(), days=days)
    return AffectedWindows(sizes, metrics["days"])


class IncrementalWindowStore:
    """Stores window results in `<root>/windows` and partial aggregates in `<root>/tallies`.

    Distinct counts are not additive, so each batch writes partial aggregates (`tallies`): its
    totals per window and distinct value. `aggregate_fn` recomputes the affected windows from their
    partial aggregates, reading only the affected time slots. Earlier input is never reread.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ):
        self.table = create_window_table(spark, f"{root}/windows")
        self._tallies = create_window_table(spark, f"{root}/tallies")
        self._key, self._summarize = key, aggregate_fn

    def merge(self, tallies: DataFrame, batch: Batch) -> None:
        """Merge a batch's partial aggregates. Idempotent, even after an interrupted attempt."""
        if self.table.has_applied(batch):
            return
        existing_folders = set(self._tallies.folders())
        is_retry = self._tallies.has_applied(batch)
        # A retry adds nothing: the batch's partial aggregates are already in the existing folders.
        n_added = 0 if is_retry else self._add_tallies(tallies, batch)
        added_df = self._tallies.read_folders(
            set(self._tallies.folders()) - existing_folders
        ).drop(FOLDER_COLUMN)
        if not existing_folders:
            self.table.append(self._windows_of(added_df, n_added), batch)
            return
        affected, stored_df = self._touched_by(
            tallies if is_retry else added_df, existing_folders
        )
        existing_df, metrics = materialize_with_metrics(
            stored_df, n_rows=F.count("*"), days=self._tallies.days_measure()
        )
        sizes = affected.sizes.unionByName(
            existing_df.select(*self._key, F.lit(1).alias("count"))
        )
        # Only windows with existing partial aggregates can have a stored row to replace.
        updated_df, keys_to_replace = run_concurrently(
            tallies.sparkSession,
            lambda: self._windows_of(
                added_df.unionByName(existing_df), n_added + metrics["n_rows"], sizes
            ),
            lambda: ChangedKeys(
                existing_df.select(affected.columns).distinct(),
                metrics["days"],
                TIME_SLOT_COLUMN,
            ),
        )
        rewrite_keys(self.table, keys_to_replace, updated_df, batch=batch)

    def _touched_by(
        self, tallies: DataFrame, folders: Collection[str]
    ) -> tuple[AffectedWindows, DataFrame]:
        """Return the windows affected by `tallies` and their partial aggregates in `folders`."""
        affected = get_affected_windows(tallies, self._key)
        candidates_df = affected.near(self._tallies, folders).drop(FOLDER_COLUMN)
        return affected, affected.among(candidates_df, many_per_key=True)

    def _windows_of(
        self, tallies: DataFrame, n_rows: int, sizes: DataFrame | None = None
    ) -> DataFrame:
        """Compute window results from partial aggregates.

        Repartition first: one file split can hold millions of rows, too many for a distinct count.
        """
        return add_time_partition_columns(
            self._summarize(repartition_by_row_count(tallies, self._key, n_rows, sizes))
        )

    def _add_tallies(self, tallies: DataFrame, batch: Batch) -> int:
        """Write a batch's partial aggregates and return the row count observed during the write."""
        observation = Observation()
        observed_df = add_time_partition_columns(tallies).observe(
            observation, F.count("*").alias("n_rows")
        )
        self._tallies.commit(observed_df, [], [batch])
        return observation.get["n_rows"]


def _merge_partial_aggregates(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*WINDOW_KEY).agg(
        *exact_distinct_metrics(),
        *metrics_from_totals(),
        F.max("batch").alias("last_batch"),
    )


class WindowStore:
    """Behaviour windows, updated from partial aggregates per path, method and user agent."""

    def __init__(self, spark: SparkSession, root: str):
        self._windows = IncrementalWindowStore(
            spark, root, WINDOW_KEY, _merge_partial_aggregates
        )
        self.table = self._windows.table

    def merge(self, logs: DataFrame, batch: Batch) -> None:
        """Merge a batch of logs idempotently."""
        grouped = assign_windows(logs).groupBy(*WINDOW_KEY, *DISTINCT_METRICS.values())
        batch_col = F.lit(batch.number).cast("int").alias("batch")
        self._windows.merge(grouped.agg(*partial_totals(), batch_col), batch)

    def read(
        self,
        days: Collection[str] | None = None,
        folders: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the windows for `days` (all by default), or from the table's `folders` if given.

        `last_batch` is the latest batch that contained logs for the window.
        """
        df = (
            self.table.read(days)
            if folders is None
            else self.table.read_folders(folders)
        )
        return df.select(*WINDOW_KEY, *METRICS, "last_batch")
