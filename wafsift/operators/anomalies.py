"""Ranking and grouping of scored behaviour windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from wafsift.operators.behavior import WINDOW_KEY, WINDOW_MINUTES
from wafsift.operators.percentiles import ALERT_PERCENTILE
from wafsift.sources.workspace import create_local_dataframe

REPORTED_WINDOWS = 10


def highest_scores(
    scored: DataFrame, top_n: int = REPORTED_WINDOWS, per: Sequence[str] = ()
) -> DataFrame:
    """Return the `top_n` most anomalous windows, overall or grouped by `per`, with `score_rank`.

    Ties are broken by window key. Spark keeps only the top rows of each partition, so even a
    skewed group is small by the time it is shuffled.
    """
    order_by = [F.desc("anomaly_score"), *WINDOW_KEY]
    if per:
        rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
        return scored.withColumn("score_rank", rank).filter(
            F.col("score_rank") <= top_n
        )
    entry = F.struct(
        -F.col("anomaly_score"), *WINDOW_KEY, F.struct("*").alias("window")
    )
    top_df = (
        scored.orderBy(*order_by)
        .limit(top_n)
        .agg(F.collect_list(entry).alias("entries"))
    )
    ranked = top_df.select(F.posexplode(F.sort_array("entries")))
    return ranked.selectExpr("col.window.*", "pos + 1 AS score_rank")


def flagged_top_scores(
    scored: DataFrame,
    top_n: int = REPORTED_WINDOWS,
    percentile: float = ALERT_PERCENTILE,
) -> DataFrame:
    """Return `highest_scores` with `is_anomaly` set for scores strictly above the given percentile.

    A score exceeds the percentile if and only if the number of lower scores exceeds the
    percentile's position. This needs only the total window count, which is observed in the same
    pass that collects the top rows. A second pass runs only when a tie spans the `top_n` cutoff.
    """
    observation = Observation()
    observed = scored.observe(observation, F.count("anomaly_score").alias("n"))
    top_rows = observed.orderBy(F.desc("anomaly_score"), *WINDOW_KEY).take(top_n + 1)
    n_windows = observation.get["n"] if top_rows else 0
    scores = [row.anomaly_score for row in top_rows]
    n_lower = {score: n_windows - rank for rank, score in enumerate(scores, 1)}
    if len(scores) > top_n and scores[top_n] == scores[top_n - 1]:
        n_lower[scores[top_n]] = scored.filter(
            F.col("anomaly_score") < scores[top_n]
        ).count()
    ranked = [
        (*row, rank, n_lower[row.anomaly_score] > percentile * (n_windows - 1))
        for rank, row in enumerate(top_rows[:top_n], 1)
    ]
    schema = f"{scored.schema.toDDL()}, score_rank int, is_anomaly boolean"
    return create_local_dataframe(scored.sparkSession, ranked, schema)


def summarize_top_scores(scored: DataFrame) -> list[dict]:
    """Collect the ten most anomalous windows as dicts for a job summary."""
    records = [row.asDict() for row in highest_scores(scored).collect()]
    return sorted(records, key=lambda record: record["score_rank"])


def merge_into_episodes(flagged: DataFrame) -> DataFrame:
    """Sessionize consecutive windows per client and host, so that one scan raises one alert."""
    session = F.session_window("window_start", f"{WINDOW_MINUTES} minutes")
    return (
        flagged.groupBy("client_ip", "host_name", session)
        .agg(
            F.count("*").alias("n_windows"),
            F.sum("total_requests").alias("total_requests"),
            F.max("anomaly_score").alias("max_anomaly_score"),
        )
        .selectExpr(
            "client_ip",
            "host_name",
            "session_window.start AS episode_start",
            "session_window.end AS episode_end",
            "n_windows",
            "total_requests",
            "max_anomaly_score",
        )
    )
