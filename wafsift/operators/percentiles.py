"""Exact, linearly interpolated percentiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.operators.lookup import with_group_aggregates
from wafsift.operators.ordering import max_group_size, with_running_total
from wafsift.session import rows_per_task
from wafsift.sources.workspace import materialize, materialize_with_metrics

# Scores above this percentile raise an alert.
ALERT_PERCENTILE = 0.99

# The relative rank error of `percentile_approx` is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def exact_percentile(
    df: DataFrame,
    value_col: str,
    share: float = ALERT_PERCENTILE,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's `threshold`: the value at sorted position `share * (n - 1)`.

    Without keys the result is a single row, whose threshold is null if there are no values. `df`
    is scanned more than once, so materialize it first. Spark's built-in `percentile` holds a whole
    group in memory, so it is used only when every group is small.
    """
    values = df.select(*keys, F.col(value_col).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    if max_group_size(values, keys) <= rows_per_task(df.sparkSession):
        return values.groupBy(*keys).agg(
            F.percentile("_value", share).alias("threshold")
        )
    return _percentile_by_bracket(values, share, keys)


def _percentile_by_bracket(
    values: DataFrame, share: float, keys: Sequence[str]
) -> DataFrame:
    """Bound the percentile with a sketch, then clamp values so only that range needs sorting."""
    margin = 4 / SKETCH_ACCURACY
    quantiles = [max(share - margin, 0.0), min(share + margin, 1.0)]
    estimates = values.groupBy(*keys).agg(
        F.count("*").alias("_size"),
        F.percentile_approx("_value", quantiles, SKETCH_ACCURACY).alias("_edges"),
    )
    # Skip clamping for small groups, where the margin may not span the two rows to interpolate.
    bounds = estimates.selectExpr(
        *keys,
        f"{share!r}D * (_size - 1) AS _position",
        f"if(_size > {SKETCH_ACCURACY}, _edges[0], NULL) AS _low",
        f"if(_size > {SKETCH_ACCURACY}, _edges[1], NULL) AS _high",
    )
    counts = (
        with_group_aggregates(values, bounds, keys)
        .groupBy(
            *keys,
            "_position",
            F.least(F.greatest("_value", "_low"), "_high").alias("_value"),
        )
        .count()
    )
    ranked = with_running_total(counts, keys, ["_value"], F.col("count"), "_through")
    neighbours = ranked.groupBy(*keys).agg(
        F.expr("min(_value) FILTER (WHERE _through > floor(_position)) AS _below"),
        F.expr("min(_value) FILTER (WHERE _through > ceil(_position)) AS _above"),
        F.expr("max(_position - floor(_position)) AS _fraction"),
    )
    return neighbours.selectExpr(
        *keys, "_below + (_above - _below) * _fraction AS threshold"
    )


def flag_top_scores(
    scored: DataFrame, keys: Sequence[str] = (), share: float = ALERT_PERCENTILE
) -> DataFrame:
    """Add each group's `threshold` and set `is_anomaly` where `anomaly_score` is strictly above."""
    scored = materialize(scored)
    thresholds = exact_percentile(scored, "anomaly_score", share, keys)
    is_anomaly = F.col("anomaly_score") > F.col("threshold")
    return with_group_aggregates(scored, thresholds, keys).withColumn(
        "is_anomaly", is_anomaly
    )


def exact_percentiles(
    df: DataFrame, value_col: str, percents: Sequence[int]
) -> list[float | None]:
    """Compute several percentiles (integers, 0-100) with a single distributed sort.

    Returns None for each percentile if there are no values.
    """
    counts = (
        df.dropna(subset=value_col).groupBy(F.col(value_col).alias("_value")).count()
    )
    ranked = with_running_total(counts, [], ["_value"], F.col("count"), "_through")
    ranked, stats = materialize_with_metrics(ranked, size=F.max("_through"))
    if not stats["size"]:
        return [None] * len(percents)
    positions = [divmod((stats["size"] - 1) * percent, 100) for percent in percents]
    ranks = sorted(
        {rank + offset for rank, rem in positions for offset in (0, rem > 0)}
    )
    matching_ranks = F.filter(
        F.lit(ranks).cast("array<long>"),
        lambda rank: rank.between(F.expr("_through - count"), F.expr("_through - 1")),
    )
    values = dict(ranked.select(F.explode(matching_ranks), "_value").collect())
    return [
        values[i] + (values[i + (rem > 0)] - values[i]) * rem / 100
        for i, rem in positions
    ]
