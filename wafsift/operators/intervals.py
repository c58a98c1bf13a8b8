"""Point-in-interval range joins, implemented as equi-joins to avoid nested loop joins.

Intervals have the columns `start` (inclusive) and `end` (exclusive).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafsift.functions.time import MICROSECOND, period_start, timestamp_literal
from wafsift.operators.lookup import Lookup
from wafsift.operators.ordering import with_next_value
from wafsift.operators.time_ranges import between
from wafsift.sources.workspace import materialize_with_metrics

# Caps the index at a few entries per interval plus this many extra, even if some intervals are
# very long.
_EXTRA_ENTRY_BUDGET = 500_000


class IntervalIndex:
    """Intervals indexed by every fixed-width time bin they overlap.

    The bin width is the median interval length, widened if needed to bound the index size.
    """

    def __init__(self, intervals: DataFrame, keys: Sequence[str] = ()):
        duration_seconds = F.expr("bigint(`end` - start)")
        self.intervals, stats = materialize_with_metrics(
            intervals.filter("start < `end`"),
            intervals=F.count("*"),
            typical=F.percentile_approx(duration_seconds, 0.5, 100),
            total=F.sum(duration_seconds),
            first=F.min("start"),
            last=F.max("end"),
        )
        self.first = stats["first"]
        self.last = stats["last"]
        self._keys = [*keys, "_period"]
        min_bin_seconds = (stats["total"] or 0) // (
            stats["intervals"] + _EXTRA_ENTRY_BUDGET
        ) + 1
        self._seconds = max(stats["typical"] or 0, min_bin_seconds)
        bins = F.sequence(
            "_period",
            F.col("end") - MICROSECOND,
            F.lit(timedelta(seconds=self._seconds)),
        )
        binned = self.intervals.withColumn(
            "_period", period_start(F.col("start"), self._seconds)
        )
        self._entries = Lookup(binned.withColumn("_period", F.explode(bins)))

    def join(self, points: DataFrame, ts: Column, how: str = "inner") -> DataFrame:
        """Join each point to the intervals that match its keys and contain the timestamp `ts`."""
        binned = points.withColumn("_period", period_start(ts, self._seconds))
        in_interval = (F.col("start") <= ts) & (ts < F.col("end"))
        return self._entries.join(binned, self._keys, how, in_interval).drop("_period")


class Timeline:
    """Overlapping time ranges, split at every boundary into disjoint segments.

    A log falls in a single segment regardless of how many ranges contain it. Logs can therefore be
    pre-aggregated per segment, and only the aggregated rows are fanned out to the ranges.
    """

    def __init__(self, ranges: DataFrame):
        index = IntervalIndex(ranges.select("start", "end").distinct())
        boundaries = index.intervals.select(
            F.explode(F.array("start", "end")).alias("segment")
        )
        segments = with_next_value(boundaries.distinct(), [], "segment", "segment_end")
        self._coverage = Lookup(index.join(segments, F.col("segment")))

    @property
    def coverage(self) -> DataFrame:
        """One row per segment (`segment`, `segment_end`) and covering range (`start`, `end`)."""
        return self._coverage.rows

    def locate(self, logs: DataFrame) -> DataFrame:
        """Return the logs that fall within any range, with their `segment`."""
        covered = self.coverage.selectExpr(
            "segment AS start", "segment_end AS `end`"
        ).distinct()
        index = IntervalIndex(covered)
        if index.first is not None:
            logs = between(
                logs, timestamp_literal(index.first), timestamp_literal(index.last)
            )
        return (
            index.join(logs, F.col("ts"))
            .withColumnRenamed("start", "segment")
            .drop("end")
        )

    def spread(self, segment_df: DataFrame) -> DataFrame:
        """Fan out each row to every range (`start`, `end`) that covers its `segment`."""
        return self._coverage.join(segment_df, ["segment"]).drop(
            "segment", "segment_end"
        )
