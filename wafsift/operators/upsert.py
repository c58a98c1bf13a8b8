"""Key-based upserts into a stored table, at a cost that scales with the size of the changes."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafsift.operators.lookup import KeyBloomFilter, Lookup
from wafsift.sources.tables import FOLDER_COLUMN, Batch, DeleteMask, Table
from wafsift.sources.workspace import materialize, materialize_with_metrics

_MAX_CELLS = 8192
_MAX_RANGES = 32

# The set of changed keys grows with the batch, and every join would collect and rebroadcast it.
_MOST_BROADCAST_BYTES = 8 * 2**20


class ChangedKeys:
    """A set of distinct keys, with the metadata needed to prune scans for their rows.

    Scans are limited to `days`, or cover all days if it is None. `locator` names an integer key
    column. A few range predicates covering its values are pushed down to the scan to skip files
    and pages outside them. Small key sets are broadcast; large ones are shuffled along with the
    rows that pass a `KeyBloomFilter`.
    """

    def __init__(
        self, keys: DataFrame, days: Collection[str] | None, locator: str | None = None
    ):
        min_max_aggs = (
            {"low": F.min(locator), "high": F.max(locator)} if locator else {}
        )
        self._keys = Lookup(
            keys, _MOST_BROADCAST_BYTES, n_keys=F.count("*"), **min_max_aggs
        )
        self._days, self.columns = days, keys.columns
        self._is_near = self._ranges(locator) if locator else F.lit(True)

    @cached_property
    def _filter(self) -> KeyBloomFilter:
        return KeyBloomFilter(self._keys.rows, self._keys.measures["n_keys"])

    def _ranges(self, locator: str) -> Column:
        """Build a range predicate by binning `locator` and merging all but the widest gaps."""
        low, high = (self._keys.measures[bound] or 0 for bound in ("low", "high"))
        bin_id = F.expr(f"{locator} div {(high - low) // _MAX_CELLS + 1}")
        bins = (
            self._keys.rows.groupBy(bin_id)
            .agg(F.min(locator), F.max(locator))
            .collect()
        )
        gaps = [(left[2], right[1]) for left, right in pairwise(sorted(bins))]
        widest_gaps = heapq.nlargest(
            _MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]
        )
        bounds = [low, *chain.from_iterable(sorted(widest_gaps)), high]
        predicates = (
            f"({locator} >= {lo}L AND {locator} <= {hi}L)"
            for lo, hi in batched(bounds, 2)
        )
        return F.expr(" OR ".join([f"{locator} IS NULL", *predicates]))

    def near(
        self, table: Table, include_folders: Collection[str] | None = None
    ) -> DataFrame:
        """Read the stored rows that may match the keys, including their `FOLDER_COLUMN`.

        If `include_folders` is given, the scan is restricted to those folders.
        """
        folders = [
            f
            for f in table.folders(self._days)
            if include_folders is None or f in include_folders
        ]
        return table.read_folders(folders).filter(self._is_near)

    def likely_among(self, df: DataFrame) -> DataFrame:
        """Prefilter by key without a shuffle. False-positive keys also keep all their rows."""
        if self._keys.is_small:
            return self._keys.join(df, self.columns, "left_semi")
        return self._filter.keep(df)

    def among(self, df: DataFrame, many_per_key: bool = False) -> DataFrame:
        """Return the rows that match the keys. With `many_per_key`, skewed keys are salted."""
        candidates = self.likely_among(df)
        if self._keys.is_small:
            return candidates
        if many_per_key:
            # Salting reads its input twice: once to detect skewed keys and once to join.
            return self._keys.join(materialize(candidates), self.columns, "left_semi")
        matched = candidates.join(
            self._keys.rows.hint("merge"), self.columns, "left_semi"
        )
        return matched.select(df.columns)


def upsert(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    batch: Batch | None = None,
    keys_change_day: bool = False,
    locator: str | None = None,
    before_write: Callable[[DataFrame], None] | None = None,
) -> None:
    """Merge `changes`, which must have one row per key, into `table`.

    A change replaces the existing row for its key, unless `merge_fn` is given: it receives the
    union of existing and changed rows and returns one row per key. No other rows are rewritten.
    The scan for existing rows covers the days in `changes`, or all days if `keys_change_day`, and
    is pruned by `locator` as in `ChangedKeys`. An already applied `batch` is skipped.
    `before_write` receives the changes and matching existing rows before the table is modified.
    """
    if table.has_applied(batch):
        return
    if not table.exists() and before_write is None:
        table.append(changes, batch)
        return
    changes, metrics = materialize_with_metrics(changes, days=table.days_measure())
    days = None if keys_change_day else metrics["days"]
    changed_keys = ChangedKeys(changes.select(*keys), days, locator)
    rewrite_keys(table, changed_keys, changes, merge_fn, batch, before_write)


def rewrite_keys(
    table: Table,
    keys: ChangedKeys,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    batch: Batch | None = None,
    before_write: Callable[[DataFrame], None] | None = None,
) -> None:
    """Rewrite the rows for `keys` as in `upsert`. Keys with no row in `changes` are deleted."""
    delete_mask, all_versions = None, changes
    if table.exists():
        existing = keys.among(keys.near(table))
        existing, metrics = materialize_with_metrics(
            (
                existing
                if merge_fn or before_write
                else existing.select(*keys.columns, FOLDER_COLUMN)
            ),
            folders=F.collect_set(FOLDER_COLUMN),
        )
        if metrics["folders"]:
            delete_mask = DeleteMask(
                existing.select(*keys.columns, FOLDER_COLUMN), metrics["folders"]
            )
            all_versions = changes.unionByName(
                existing.drop(FOLDER_COLUMN), allowMissingColumns=True
            )
            if merge_fn is not None:
                changes = merge_fn(all_versions).select(changes.columns)
    if before_write is not None:
        before_write(all_versions)
    table.append(changes, batch, delete_mask)


def insert_missing(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Insert the rows whose key is not yet in `table`. `df` must have one row per key."""
    if table.exists():
        df, metrics = materialize_with_metrics(df, days=table.days_measure())
        df = df.join(table.read(metrics["days"]), list(keys), "left_anti").select(
            df.columns
        )
    table.append(df)
