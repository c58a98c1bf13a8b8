"""The flat-array forest representation that tasks use for training and inference."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wafsift.models.versions import ModelError

LEAF = -1

# One row per tree. Each array has one element per node; `class_counts` has one array per class.
TREE_SCHEMA = """
    split_feature array<int>, split_value array<double>,
    left_child array<int>, right_child array<int>, class_counts array<array<bigint>>"""

_NODE_ARRAY_COLUMNS = ("split_feature", "split_value", "left_child", "right_child")
_TRAVERSAL_BATCH_SIZE = 2**17


@dataclass(frozen=True, eq=False)
class Forest:
    """Parallel arrays of nodes, ordered by tree. `roots`, `left` and `right` hold node indices.

    Values less than or equal to a node's `threshold` go left. `counts` holds the number of training
    rows that reached each node, per class.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray
    version: str | None = None

    @classmethod
    def from_arrow(
        cls, trees: pa.Table, n_features: int, version: str | None = None
    ) -> Forest:
        """Build a forest from rows of `TREE_SCHEMA`. Raises `ModelError` if a tree is malformed."""

        def require(condition, message: str) -> None:
            if not np.all(condition):
                raise ModelError(f"forest {version} is malformed: {message}")

        def flatten(lists) -> np.ndarray:
            require(
                pc.list_value_length(lists).to_numpy() == sizes,
                "its lists differ in length",
            )
            return pc.list_flatten(lists).to_numpy().astype(float)

        sizes = pc.list_value_length(trees["split_feature"]).to_numpy()
        require(
            len(sizes) > 0 and np.all(sizes > 0),
            "it has no trees, or a tree has no nodes",
        )
        feature, threshold, left, right = (
            flatten(trees[name]) for name in _NODE_ARRAY_COLUMNS
        )
        classes = range(len(trees["class_counts"][0]))
        counts = np.column_stack(
            [flatten(pc.list_element(trees["class_counts"], c)) for c in classes]
        )

        roots = np.cumsum(sizes) - sizes
        is_split = feature != LEAF
        require(
            (feature >= LEAF) & (feature < n_features),
            "a node tests an unknown feature",
        )
        require(~np.isnan(threshold[is_split]), "a split has no value")
        require(counts >= 0, "a row count is missing or negative")
        require(counts[~is_split].sum(axis=1) > 0, "no training row reached a leaf")
        children = np.stack([left, right])
        in_bounds = (children > 0) & (children < np.repeat(sizes, sizes))
        require(in_bounds[:, is_split], "a child lies outside its tree")
        children = np.where(is_split, children + np.repeat(roots, sizes), LEAF).astype(
            np.int64
        )
        require(
            np.bincount(children[:, is_split].ravel()) <= 1, "a node has two parents"
        )
        return cls(
            roots, feature.astype(np.int64), threshold, *children, counts, version
        )

    def to_arrow(self) -> pa.Table:
        """Convert the forest to an Arrow table with `TREE_SCHEMA`."""
        offsets = np.append(self.roots, len(self.feature))
        tree_start = np.repeat(self.roots, np.diff(offsets))

        def group_by_tree(values: np.ndarray, dtype) -> pa.ListArray:
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), values.astype(dtype)
            )

        def to_local_indices(child: np.ndarray) -> pa.ListArray:
            return group_by_tree(
                np.where(self.feature == LEAF, LEAF, child - tree_start), np.int32
            )

        counts = np.split(self.counts.astype(np.int64), self.roots[1:])
        return pa.table(
            {
                "split_feature": group_by_tree(self.feature, np.int32),
                "split_value": group_by_tree(self.threshold, np.float64),
                "left_child": to_local_indices(self.left),
                "right_child": to_local_indices(self.right),
                "class_counts": [tree_counts.T.tolist() for tree_counts in counts],
            }
        )

    def class_shares(self) -> np.ndarray:
        """Return the class proportions of each node's training rows."""
        return self.counts / np.maximum(self.counts.sum(axis=1, keepdims=True), 1)

    def leaf_boxes(self, n_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return leaf indices in tree order, with their feature bounds `low < vector <= high`."""
        node = self.roots
        low = np.full((len(node), n_features), -np.inf)
        high = -low
        leaves_by_level = []
        while len(node):
            is_split = self.feature[node] != LEAF
            leaves_by_level.append((node[~is_split], low[~is_split], high[~is_split]))
            node = node[is_split]
            low = low[is_split]
            high = high[is_split]
            feature_mask = self.feature[node, None] == np.arange(n_features)
            threshold = self.threshold[node, None]
            low = np.concatenate(
                [low, np.where(feature_mask, np.maximum(low, threshold), low)]
            )
            high = np.concatenate(
                [np.where(feature_mask, np.minimum(high, threshold), high), high]
            )
            node = np.concatenate([self.left[node], self.right[node]])
        leaves, low, high = map(np.concatenate, zip(*leaves_by_level))
        order = np.argsort(leaves)
        return leaves[order], low[order], high[order]

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Predict class probabilities by averaging leaf class proportions over all trees."""
        votes = np.zeros((len(vectors), self.counts.shape[1]))
        self.add_votes(vectors, votes)
        return votes / len(self.roots)

    def add_votes(self, vectors: np.ndarray, votes: np.ndarray) -> None:
        """Add the class proportions of each vector's leaves to `votes` in place, tree by tree."""
        proportions = self.class_shares()
        batch_size = max(_TRAVERSAL_BATCH_SIZE // len(self.roots), 1)
        for start in range(0, len(vectors), batch_size):
            for leaves in self._leaves(vectors[start : start + batch_size]):
                votes[start : start + batch_size] += proportions[leaves]

    def _leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Traverse all trees at once and return leaf indices with shape (n_trees, n_vectors)."""
        is_leaf = self.feature == LEAF
        split_feature = np.maximum(self.feature, 0)
        # Leaves point to themselves, which avoids filtering out finished traversals at each level.
        children = np.where(
            is_leaf, np.arange(len(is_leaf)), [self.left, self.right]
        ).T.ravel()
        values = vectors.ravel().astype(float)
        row_start = np.arange(len(vectors)) * vectors.shape[1]
        node = np.repeat(self.roots[:, None], len(vectors), axis=1)
        while not is_leaf[node].all():
            goes_right = values[row_start + split_feature[node]] > self.threshold[node]
            node = children[2 * node + goes_right]
        return node
