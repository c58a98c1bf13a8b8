"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.llm.frames import salted_join
from wafsift.sources.workspace import stage_as_parquet


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return each `node` and its `root`, the smallest node in its component.

    `input_edges_df` is an edge list with two long columns. In each iteration, a node's parent is
    its smallest neighbour with a lower ID. The edge to the parent is redirected to the grandparent,
    and every other edge to the parents of its endpoints (Liu and Tarjan, 2019). Path lengths thus
    shrink geometrically until every component is a star.
    """
    edges_df = stage_as_parquet(_canonicalize_edges(input_edges_df))
    while True:
        endpoints_df = edges_df.selectExpr(
            "inline(array((high, low), (low AS high, NULL AS low)))"
        )
        nodes_df = stage_as_parquet(
            endpoints_df.groupBy(F.col("high").alias("node")).agg(
                F.min(F.coalesce("low", "high")).alias("parent"),
                F.count("*").alias("n_rows"),
            )
        )
        if nodes_df.filter("parent < node AND n_rows > 1").isEmpty():
            return nodes_df.select("node", F.col("parent").alias("root"))
        for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
            parents_df = nodes_df.toDF(endpoint, f"{endpoint}_parent", "n_rows")
            edges_df = salted_join(
                edges_df,
                parents_df.drop("n_rows"),
                endpoint,
                other_endpoint,
                parents_df,
            )
        redirected_df = edges_df.selectExpr(
            "if(low = high_parent, high, high_parent) AS upper", "low_parent"
        )
        edges_df = stage_as_parquet(_canonicalize_edges(redirected_df))


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Order endpoints as `high` and `low`, and drop self-loops and duplicate edges."""
    endpoint_cols = edges_df.columns
    ordered_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    return ordered_df.filter("high != low").distinct()
