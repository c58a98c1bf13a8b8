"""Versioned storage for URL forests, with one row per tree. The highest version is the latest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wafsift.functions.urls import URL_FEATURES
from wafsift.models.trees import LEAF, TREE_SCHEMA, Forest
from wafsift.models.versions import ModelError, next_version
from wafsift.sources.tables import Table

# Limit the size of a loaded forest, since it is sent to every executor.
MAX_FOREST_BYTES = 512 * 2**20


def with_class_counts(trees_df: DataFrame) -> DataFrame:
    """Convert stored binary classification trees to the columns of `TREE_SCHEMA`."""
    return trees_df.selectExpr(
        "* EXCEPT (n_benign, n_attack)", "array(n_benign, n_attack) AS class_counts"
    )


def check_forest_size(n_nodes: int, n_classes: int = 2) -> None:
    """Raise if the forest is too large to broadcast. Each node has four values and class counts."""
    if 8 * n_nodes * (4 + n_classes) > MAX_FOREST_BYTES:
        raise ModelError(
            f"a forest of {n_nodes} nodes exceeds {MAX_FOREST_BYTES} bytes"
        )


def list_versions(trees_df: DataFrame) -> list[str]:
    """Return the versions in a table of stored trees, oldest first."""
    return sorted(
        version for (version,) in trees_df.select("model_version").distinct().collect()
    )


def load_forest(trees_df: DataFrame) -> Forest:
    """Load the latest stored forest. Raises `ModelError` if it is missing or malformed."""
    sizes_df = trees_df.groupBy("model_version").agg(
        F.sum(F.size("split_feature")).alias("nodes")
    )
    latest = sizes_df.orderBy(F.desc("model_version")).first()
    if latest is None:
        raise ModelError("no forest is stored")
    check_forest_size(latest.nodes or 0)
    forest_df = with_class_counts(
        trees_df.filter(F.col("model_version") == latest.model_version)
    )
    return Forest.from_arrow(
        forest_df.toArrow().sort_by("tree_id"), len(URL_FEATURES), latest.model_version
    )


def store_trees(store: Table, trees: DataFrame) -> None:
    """Atomically append two-class trees that have `model_version` and unique 0-based `tree_id`s."""
    max_tree_id = (
        store.read().agg(F.max("tree_id")).first()[0] if store.exists() else None
    )
    store.append(
        trees.selectExpr(
            f"tree_id + {(max_tree_id or 0) + 1}L AS tree_id",
            "model_version",
            "split_feature",
            "split_value",
            "left_child",
            "right_child",
            "class_counts[0] AS n_benign",
            "class_counts[1] AS n_attack",
        )
    )


def save_forest(store: Table, forest: Forest) -> str:
    """Atomically save `forest` as the latest version and return that version."""
    existing_versions = list_versions(store.read()) if store.exists() else []
    version = next_version(max(existing_versions, default=None))
    trees = forest.to_arrow().append_column(
        "tree_id", pa.array(np.arange(len(forest.roots)))
    )
    trees_df = store.spark.createDataFrame(trees, f"{TREE_SCHEMA}, tree_id bigint")
    store_trees(store, trees_df.withColumn("model_version", F.lit(version)).coalesce(1))
    return version


def feature_importance(trees_df: DataFrame) -> DataFrame:
    """Compute each feature's impurity-based `importance` and `importance_rank` per stored version.

    Each split contributes its decrease in weighted Gini impurity to its feature. Gains are
    normalised within each tree and averaged over the trees with nonzero total gain.
    """

    def gini(node: str) -> str:
        benign = f"n_benign[{node}]"
        attack = f"n_attack[{node}]"
        return (
            f"coalesce(try_divide(2D * {benign} * {attack}, {benign} + {attack}), 0D)"
        )

    gain = f"{gini('node')} - {gini('left_child[node]')} - {gini('right_child[node]')}"
    feature_gains = (
        F.expr(f"sum(if(used = {index}, gain, 0D)) AS {name}")
        for index, name in enumerate(URL_FEATURES)
    )
    tree_gains_df = (
        trees_df.selectExpr("*", "posexplode_outer(split_feature) AS (node, used)")
        .selectExpr(
            "model_version", "tree_id", "used", f"if(used = {LEAF}, 0D, {gain}) AS gain"
        )
        .groupBy("model_version", "tree_id")
        .agg(*feature_gains)
        .withColumn("total", F.expr(" + ".join(URL_FEATURES)))
    )
    rank_window = Window.partitionBy("model_version").orderBy(
        F.desc("importance"), "feature"
    )
    return (
        tree_gains_df.unpivot(
            ["model_version", "total"], list(URL_FEATURES), "feature", "credit"
        )
        .groupBy("model_version", "feature")
        .agg(F.expr("coalesce(avg(try_divide(credit, total)), 0D) AS importance"))
        .withColumn("importance_rank", F.row_number().over(rank_window))
    )
