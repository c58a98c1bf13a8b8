"""Log coverage of scheduled runs: the time ranges they read and the logs they miss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.functions.predicates import has_client_ip, has_timestamp, client_ip_or_null
from wafsift.functions.time import format_file_timestamp, last_closed_window
from wafsift.operators.intervals import IntervalIndex, Timeline
from wafsift.operators.time_ranges import READ_RANGES, VPS_DETECTION, ReadRange


def run_ranges(
    runs: DataFrame, read_ranges: Sequence[ReadRange] = READ_RANGES
) -> DataFrame:
    """Return one row per run and read range, dropping runs whose job has no matching range.

    `range_start`, `range_end` and `end_included` give the range as the job defines it. `start`
    and `end` give the equivalent half-open interval.
    """
    range_structs = []
    for read_range in read_ranges:
        start, end = read_range.bounds(F.col("as_of"))
        range_structs.append(
            F.struct(
                F.lit(read_range.job_name).alias("_reader"),
                F.lit(read_range.kind).alias("range_kind"),
                start.alias("range_start"),
                end.alias("range_end"),
                F.lit(read_range.end_included).alias("end_included"),
            )
        )
    return (
        runs.select("*", F.inline(F.array(*range_structs)))
        .filter("job_name = _reader")
        .selectExpr(
            "* EXCEPT (_reader)",
            "range_start AS start",
            "range_end + int(end_included) * INTERVAL 1 MICROSECOND AS `end`",
        )
    )


def count_logs_per_range(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the read ranges of all runs, with the number of logs in each as `n_logs`."""
    ranges = run_ranges(runs)
    timeline = Timeline(ranges)
    segment_counts = timeline.locate(logs).groupBy("segment").count()
    by_range = timeline.spread(segment_counts).groupBy("start", "end")
    counts = by_range.agg(F.sum("count").alias("n_logs"))
    return (
        ranges.join(counts, ["start", "end"], "left")
        .fillna(0, "n_logs")
        .drop("start", "end")
    )


def closed_window_traffic(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each run's last closed reporting window with its label, log and client counts."""
    start, end = last_closed_window(F.col("as_of"), F.expr("nullif(window_minutes, 0)"))
    windows = runs.filter("window_minutes >= 1").select(
        "run_id", start.alias("start"), end.alias("end")
    )
    timeline = Timeline(windows)
    segment_counts = timeline.locate(logs).groupBy("segment", "client_ip").count()
    traffic = (
        timeline.spread(segment_counts)
        .groupBy("start", "end")
        .agg(
            F.sum("count").alias("n_logs"),
            F.count_distinct(client_ip_or_null()).alias("n_clients"),
        )
    )
    return windows.join(traffic, ["start", "end"], "left").select(
        "run_id",
        F.col("start").alias("window_start"),
        F.col("end").alias("window_end"),
        format_file_timestamp(F.col("start")).alias("label"),
        F.zeroifnull("n_logs").alias("n_logs"),
        F.zeroifnull("n_clients").alias("n_clients"),
    )


def missed_by_polling(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Return client logs that no VPS detection run read, with `covering_runs` and `reason`.

    The reason is "not_covered" if no run's range contains the log, and "late" if it was ingested
    after the last covering run had started.
    """
    poll_ranges = (
        run_ranges(runs, [VPS_DETECTION])
        .groupBy("start", "end")
        .agg(F.count("*").alias("runs"), F.max("as_of").alias("as_of"))
    )
    segments = (
        Timeline(poll_ranges)
        .coverage.join(poll_ranges, ["start", "end"])
        .groupBy("segment", "segment_end")
        .agg(F.sum("runs").alias("runs"), F.max("as_of").alias("last_run"))
        .withColumnsRenamed({"segment": "start", "segment_end": "end"})
    )
    return (
        IntervalIndex(segments)
        .join(logs.filter(has_timestamp() & has_client_ip()), F.col("ts"), "left")
        .filter("last_run IS NULL OR ingested_at > last_run")
        .select(
            *logs.columns,
            F.zeroifnull("runs").alias("covering_runs"),
            F.expr("if(runs IS NULL, 'not_covered', 'late') AS reason"),
        )
    )
