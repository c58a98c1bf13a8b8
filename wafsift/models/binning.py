"""Bin forest training data into a histogram whose size does not grow with log volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wafsift.functions.urls import URL_FEATURES
from wafsift.models.trees import LEAF
from wafsift.operators.lookup import Lookup

# A feature with more distinct values than bins is split only at its quantiles.
BINS = 64


def _bin_edges(examples_df: DataFrame, bins: int) -> DataFrame:
    """Compute the bin edges for each forest and feature as midpoints between adjacent values.

    Window partitions stay small because feature cardinality is bounded by the maximum path length.
    """
    value_counts_df = (
        examples_df.select(
            "*", F.posexplode(F.array(*URL_FEATURES)).alias("feature", "value")
        )
        .groupBy("forest_no", "feature", "value")
        .agg(F.sum("n_rows").alias("mass"))
    )
    feature_window = Window.partitionBy("forest_no", "feature")
    cumulative_df = value_counts_df.withColumns(
        {
            "next_value": F.lead("value").over(feature_window.orderBy("value")),
            "through": F.sum("mass").over(feature_window.orderBy("value")),
            "total": F.sum("mass").over(feature_window),
            "n_values": F.count("*").over(feature_window),
        }
    )
    crosses_quantile = (
        f"{bins} * through div total > {bins} * (through - mass) div total"
    )
    edge_expr = (
        f"if(n_values <= {bins} OR {crosses_quantile}, (value + next_value) / 2, NULL)"
    )
    edge_lists = (
        F.expr(
            f"sort_array(collect_list({edge_expr}) FILTER (WHERE feature = {index}))"
        )
        for index in range(len(URL_FEATURES))
    )
    return cumulative_df.groupBy("forest_no").agg(F.array(*edge_lists).alias("_edges"))


class FeatureBins:
    """Up to `bins` (2 to 256) roughly equal-frequency bins for each feature and `forest_no`."""

    def __init__(self, examples_df: DataFrame, bins: int = BINS):
        if not 2 <= bins <= 256:
            raise ValueError(f"a feature takes from 2 to 256 bins, not {bins}")
        self._edges = Lookup(_bin_edges(examples_df, bins))

    def histogram(self, examples_df: DataFrame) -> DataFrame:
        """Replace feature values with bin indices and sum `n_rows` over identical binned rows."""
        bins = {
            name: F.expr(f"size(filter(_edges[{index}], edge -> edge < {name}))")
            for index, name in enumerate(URL_FEATURES)
        }
        binned_df = self._edges.join(examples_df, ["forest_no"]).withColumns(bins)
        group_cols = [name for name in examples_df.columns if name != "n_rows"]
        return binned_df.groupBy(*group_cols).agg(F.sum("n_rows").alias("n_rows"))

    def with_feature_values(self, trees_df: DataFrame) -> DataFrame:
        """Convert the trees' split thresholds from bin indices back to feature values."""
        split_values = f"""
            zip_with(split_feature, split_value,
                     (feature, bin) -> if(feature = {LEAF}, 0D, _edges[feature][int(bin)]))"""
        joined_df = self._edges.join(trees_df, ["forest_no"])
        return joined_df.withColumn("split_value", F.expr(split_values)).drop("_edges")
