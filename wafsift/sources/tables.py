"""Output tables with atomic commits, so an interrupted job cannot corrupt them.

Spark's overwrite modes delete the old files before the new ones are in place. Here every write
goes to new folders, and a small commit record then lists the folders that make up the table:

    <root>/<day column>=2025-06-01/write=<id>/part-*    (tables partitioned by day)
    <root>/write=<id>/part-*                            (unpartitioned tables)
    <root>/_masks/<id>/part-*                           (delete masks: keys of replaced rows)
    <root>/_commits/0000000007.json

Readers see the previous snapshot until the commit record exists. Updates are merge-on-read: the
old row is masked without rewriting its folder, and compaction physically removes masked rows.
A table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wafsift.sources import csv, files

# A missing or corrupt file must fail the job, regardless of the session configuration.
STRICT_READ = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

FOLDER_COLUMN = "_folder"

_WRITE = "write"


def _partition_value_sql(day_column: str) -> str:
    """Return SQL that formats a day as Spark does in partition folder names."""
    return f"coalesce(string({day_column}), '__HIVE_DEFAULT_PARTITION__')"


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("/")[0].partition("=")[2]


class Batch(NamedTuple):
    """Identifies an input batch for idempotent writes."""

    source: str
    number: int = 0


class DeleteMask(NamedTuple):
    """Rows to logically delete: their keys with `FOLDER_COLUMN`, and their distinct folders."""

    rows: DataFrame
    folders: Collection[str]


def _add_applied_batches(
    applied: dict[str, list], batches: Iterable[Batch | None]
) -> dict[str, list]:
    """Merge `batches` into each source's ranges of applied batch numbers; a stream needs only one."""
    applied = dict(applied)
    for source, number in filter(None, batches):
        ranges = []
        for start, end in sorted([*applied.get(source, []), [number, number]]):
            if ranges and start <= ranges[-1][1] + 1:
                ranges[-1][1] = max(ranges[-1][1], end)
            else:
                ranges.append([start, end])
        applied[source] = ranges
    return applied


class Table:
    """A Parquet or CSV table under `root`, partitioned by `day_column` if given.

    Files are sorted by the integer `sort_column`, if given, so that a filter on it skips most of
    each file. An existing table's layout comes from its commit log, so readers need only its root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        day_column: str | None = None,
        file_format: str = "parquet",
        sort_column: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = files.Journal(spark, f"{self.root}/_commits")
        self._blank = {
            "number": 0,
            "day": day_column,
            "format": file_format,
            "sort": sort_column,
            "folders": [],
            "masks": {},
            "batches": {},
        }
        self._own_folders: set[str] = set()

    def _state(self) -> dict:
        return self._blank | (self._commits.latest() or {})

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return len(self._commits) > 0

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether `batch` has already been committed."""
        ranges = self._state()["batches"].get(batch.source, []) if batch else []
        return any(start <= batch.number <= end for start, end in ranges)

    def folders(self, days: Collection[str] | None = None) -> list[str]:
        """List the current folders relative to the root, optionally filtered by `yyyy-MM-dd` days."""
        state = self._state()
        if days is None:
            return state["folders"]
        partitions = {f"{state['day']}={day}" for day in days}
        return [
            folder for folder in state["folders"] if folder.split("/")[0] in partitions
        ]

    def paths(self) -> list[str]:
        """List the current folders' full paths for external tools, which ignore delete masks."""
        return [f"{self.root}/{folder}" for folder in self.folders()]

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders, which are safe to delete while no job writes."""
        state = self._state()
        mask_paths = files.glob(self.spark, f"{self.root}/_masks/*")
        all_folders = {
            *self._written_by("*", state),
            *(f"_masks/{m.split('/')[-1]}" for m in mask_paths),
        }
        return sorted(all_folders - {*state["folders"], *state["masks"]})

    def drop_own_unused(self) -> None:
        """Delete superseded folders written by this instance. Call only once they have no readers."""
        for folder in self._own_folders - set(self.folders()):
            files.delete(self.spark, f"{self.root}/{folder}")
            self._own_folders.remove(folder)

    def days_measure(self) -> Column:
        """Return an aggregate of the distinct day partition values; null if unpartitioned."""
        day_column = self._state()["day"]
        return F.expr(
            f"collect_set({_partition_value_sql(day_column)})"
            if day_column
            else "max(NULL)"
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not change the returned DataFrame."""
        return self.read_folders(self.folders(days)).drop(FOLDER_COLUMN)

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given folders, applying delete masks and adding `FOLDER_COLUMN`."""
        state, folders = self._state(), set(folders)
        if "schema" not in state:
            raise FileNotFoundError(f"no finished write under {self.root}")
        masks = {
            mask: overlap
            for mask, targets in state["masks"].items()
            if (overlap := folders & set(targets))
        }
        masked_folders = set().union(*masks.values())
        df = self._scan(folders - masked_folders, state)
        if not masks:
            return df
        deleted_keys = self.spark.read.options(**STRICT_READ).schema(
            df.select(state["keys"]).schema
        )
        deleted_keys = deleted_keys.parquet(*(f"{self.root}/{mask}" for mask in masks))
        return df.unionByName(
            self._scan(masked_folders, state).join(
                deleted_keys, state["keys"], "left_anti"
            )
        )

    def _scan(self, folders: Iterable[str], state: dict) -> DataFrame:
        schema = StructType.fromJson(state["schema"]).add(_WRITE, "string")
        options = csv.read_options() if state["format"] == "csv" else {}
        reader = self.spark.read.schema(schema).options(
            basePath=self.root, **STRICT_READ, **options
        )
        df = reader.load(
            [f"{self.root}/{folder}" for folder in sorted(folders)], state["format"]
        )
        folder_sql = f"'{_WRITE}=' || {_WRITE}"
        if day_column := state["day"]:
            folder_sql = f"'{day_column}=' || {_partition_value_sql(day_column)} || '/' || {folder_sql}"
        return df.select(*schema.names[:-1], F.expr(folder_sql).alias(FOLDER_COLUMN))

    def file_counts(self) -> Counter[str]:
        """Count the data files in each day partition. An unpartitioned table uses the key ""."""
        counts = Counter()
        for folder in self.folders():
            counts[_parse_partition_day(folder)] += len(
                files.glob(self.spark, f"{self.root}/{folder}/part-*")
            )
        return counts

    def append(
        self, df: DataFrame, batch: Batch | None = None, mask: DeleteMask | None = None
    ) -> None:
        """Atomically append `df` and apply `mask`, unless `batch` is already committed."""
        if not self.has_applied(batch):
            self.commit(self._arrange(df), [], [batch], mask)

    def replace(
        self,
        df: DataFrame,
        days: Collection[str] | None = None,
        batches: Iterable[Batch] = (),
    ) -> None:
        """Overwrite the given day partitions, or the whole table and its batch history."""
        self.commit(
            self._arrange(df), None if days is None else self.folders(days), batches
        )

    def compact(self, days: Collection[str] | None = None) -> list[str]:
        """Rewrite the partitions that have multiple folders or masked rows, and return their days.

        The new files are committed only if the row count is unchanged.
        """
        folders, masked_folders = self.folders(days), set().union(
            *self._state()["masks"].values()
        )
        folders_per_day = Counter(map(_parse_partition_day, folders))
        days_to_compact = {
            _parse_partition_day(f)
            for f in folders
            if f in masked_folders or folders_per_day[_parse_partition_day(f)] > 1
        }
        if folders := [
            folder
            for folder in folders
            if _parse_partition_day(folder) in days_to_compact
        ]:
            df = self.read_folders(folders).drop(FOLDER_COLUMN)
            rebalanced = (
                self._arrange(df) if self._state()["day"] else df.hint("rebalance")
            )
            self.commit(rebalanced, folders, expected_rows=df.count())
        return sorted(days_to_compact)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by day to avoid small files; Spark splits a skewed day across tasks."""
        day_column = self._state()["day"]
        return df.hint("rebalance", day_column) if day_column else df

    def commit(
        self,
        df: DataFrame,
        replaced_folders: Collection[str] | None,
        batches: Iterable[Batch | None] = (),
        mask: DeleteMask | None = None,
        expected_rows: int | None = None,
    ) -> None:
        """Write `df` and `mask`, then atomically add them, remove `replaced_folders` and log `batches`.

        Passing `replaced_folders=None` overwrites the whole table and resets its batch history.
        """
        state = self._state() | {"schema": df.schema.jsonValue()}
        if replaced_folders is None:
            state, replaced_folders = state | {"batches": {}}, state["folders"]
        retained_folders = set(state["folders"]) - set(replaced_folders)
        new_folders = self._write(df, state)
        if (
            expected_rows is not None
            and self._scan(new_folders, state).count() != expected_rows
        ):
            raise OSError(
                f"the new files under {self.root} do not hold {expected_rows} rows"
            )
        masks = {
            name: targets
            for name, targets in state["masks"].items()
            if not retained_folders.isdisjoint(targets)
        }
        if mask is not None:
            name = f"_masks/{uuid.uuid4().hex}"
            mask.rows.hint("rebalance").write.parquet(f"{self.root}/{name}")
            masks[name], state["keys"] = sorted(mask.folders), mask.rows.columns
        record = {
            **state,
            "number": state["number"] + 1,
            "folders": sorted(retained_folders.union(new_folders)),
            "masks": masks,
            "batches": _add_applied_batches(state["batches"], batches),
        }
        self._commits.append(record, record["number"])
        self._own_folders.update(new_folders)

    def _write(self, df: DataFrame, state: dict) -> list[str]:
        write_id = f"w{uuid.uuid4().hex}"
        options = csv.WRITE_OPTIONS if state["format"] == "csv" else {}
        partition_columns = [state["day"], _WRITE] if state["day"] else []
        df = df.withColumn(_WRITE, F.lit(write_id))
        if state["sort"]:
            df = df.sortWithinPartitions(*partition_columns, state["sort"])
        if partition_columns:
            df.write.save(
                self.root, state["format"], "append", partition_columns, **options
            )
        else:
            folder = f"{self.root}/{_WRITE}={write_id}"
            df.drop(_WRITE).write.save(folder, state["format"], **options)
        return self._written_by(write_id, state)

    def _written_by(self, write_id: str, state: dict) -> list[str]:
        segments = [f"{state['day']}=*"] if state["day"] else []
        segments.append(f"{_WRITE}={write_id}")
        paths = files.glob(self.spark, "/".join([self.root, *segments]))
        return ["/".join(path.split("/")[-len(segments) :]) for path in paths]


class UnreadFolderTracker:
    """Returns each folder of a table once, after its day partition receives a write."""

    def __init__(self, table: Table):
        self._table = table
        self._at_start = set(table.folders())
        self._taken: set[str] = set()

    def take(self, extra_days: Collection[str] = ()) -> set[str]:
        """Consume the unread folders of `extra_days` and of days written to since the last call."""
        new_folders = set(self._table.folders()) - self._at_start - self._taken
        folders = (
            set(
                self._table.folders(
                    {*map(_parse_partition_day, new_folders), *extra_days}
                )
            )
            - self._taken
        )
        self._taken |= folders
        return folders
