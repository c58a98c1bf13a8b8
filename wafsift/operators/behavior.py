"""Behaviour metrics per client and site over five-minute tumbling windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafsift.functions.predicates import is_error
from wafsift.functions.sketches import distinct_estimate, distinct_sketch
from wafsift.functions.time import floor_time
from wafsift.operators.sites import ActiveSites

WINDOW_MINUTES = 5
WINDOW_KEY = ("client_ip", "host_name", "window_start")

# Metric name -> source log column, for distinct counts and means respectively.
DISTINCT_METRICS = {
    "distinct_urls": "url_path",
    "methods_variety": "method",
    "unique_user_agents": "user_agent",
}
MEAN_METRICS = {
    "bytes_avg_request": "request_bytes",
    "bytes_avg_response": "response_bytes",
    "avg_response_time": "response_timetaken",
    "avg_server_time": "server_time",
}

# The autoencoder's input features, in the order that saved models expect.
METRICS = (*DISTINCT_METRICS, *MEAN_METRICS, "error_ratio", "total_requests")

# The log columns from which windows are computed.
WINDOW_INPUTS = (
    "ts",
    "client_ip",
    "host_names",
    "status_code",
    *DISTINCT_METRICS.values(),
    *MEAN_METRICS.values(),
)

# The cardinality up to which each approximate distinct count is effectively exact.
PRECISION_LIMITS = {
    "distinct_urls": 300,
    "methods_variety": 40,
    "unique_user_agents": 400,
}


def explode_hosts(logs: DataFrame) -> DataFrame:
    """Explode `host_names` into one row per log and distinct, non-null `host_name`."""
    host_name = F.expr(
        "explode(if(size(host_names) > 1, array_distinct(host_names), host_names))"
    )
    return logs.withColumn("host_name", host_name).filter("host_name IS NOT NULL")


def assign_windows(
    logs: DataFrame, actor: str = "client_ip", minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Add `window_start` and apply `explode_hosts`, dropping logs with a null `ts` or `actor`."""
    valid_logs = logs.filter(f"ts IS NOT NULL AND {actor} IS NOT NULL")
    return explode_hosts(
        valid_logs.withColumn("window_start", floor_time(F.col("ts"), minutes))
    )


def exact_distinct_metrics() -> list[Column]:
    """Return exact distinct-count aggregates for `DISTINCT_METRICS`.

    Spark shuffles these by window and value, so a scanner's paths are distributed across all tasks.
    """
    return [
        F.count_distinct(field).alias(metric)
        for metric, field in DISTINCT_METRICS.items()
    ]


def _estimated_distinct_metrics() -> list[Column]:
    return [
        distinct_estimate(distinct_sketch(field, PRECISION_LIMITS[metric])).alias(
            metric
        )
        for metric, field in DISTINCT_METRICS.items()
    ]


def behavior_windows(
    logs: DataFrame,
    sites: ActiveSites | None = None,
    *,
    actor: str = "client_ip",
    minutes: int = WINDOW_MINUTES,
    exact: bool = True,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the nine non-null `METRICS` for each `actor`, `host_name` and `window_start`.

    If `sites` is given, other hosts are filtered out before the shuffle. With `exact=False`,
    distinct counts are estimated from bounded-size sketches. `also` lists additional aggregates.
    """
    windowed = assign_windows(logs, actor, minutes)
    if sites is not None:
        windowed = sites.keep(windowed)
    return windowed.groupBy(actor, "host_name", "window_start").agg(
        *(exact_distinct_metrics() if exact else _estimated_distinct_metrics()),
        *(
            F.expr(f"coalesce(avg({field}), 0) AS {metric}")
            for metric, field in MEAN_METRICS.items()
        ),
        (F.count_if(is_error()) / F.count("*")).alias("error_ratio"),
        F.count("*").alias("total_requests"),
        *also,
    )


def partial_totals() -> list[Column]:
    """Return partial sums and counts that `metrics_from_totals` can merge under any grouping."""
    fields = MEAN_METRICS.values()
    return [
        *(F.expr(f"sum(double({field})) AS sum_{field}") for field in fields),
        *(F.expr(f"count({field}) AS n_{field}") for field in fields),
        F.count_if(is_error()).alias("n_errors"),
        F.count("*").alias("n_logs"),
    ]


def metrics_from_totals(filter_sql: str = "true") -> list[Column]:
    """Merge the `partial_totals` rows that match `filter_sql` into the six additive metrics."""

    def sum_sql(column: str) -> str:
        return f"sum({column}) FILTER (WHERE {filter_sql})"

    means = [
        f"coalesce(try_divide({sum_sql(f'sum_{field}')}, {sum_sql(f'n_{field}')}), 0) AS {metric}"
        for metric, field in MEAN_METRICS.items()
    ]
    counts = [
        f"{sum_sql('n_errors')} / {sum_sql('n_logs')} AS error_ratio",
        f"{sum_sql('n_logs')} AS total_requests",
    ]
    return [F.expr(metric) for metric in means + counts]
