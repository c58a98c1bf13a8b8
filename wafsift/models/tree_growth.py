"""Histogram-based tree growth, run by each training task for its subset of a forest's trees."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wafsift.models.trees import LEAF, Forest

# The bootstrapped cells at one tree level, as parallel arrays of node index, code and weight.
_NodeSamples = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ForestParameters:
    """Random forest hyperparameters.

    `min_leaf` and `min_split` are row counts. `feature_share` is the fraction of features
    considered at each split.
    """

    n_trees: int = 100
    max_depth: int = 10
    min_leaf: int = 1
    min_split: int = 2
    feature_share: float = 0.4

    def features_per_split(self, n_features: int) -> int:
        """Return the number of features to consider at each split."""
        return max(int(self.feature_share * n_features), 1)


class Cells:
    """The non-empty cells of a histogram, sorted so that results do not depend on input order.

    Each cell is packed into a 64-bit code: one byte per feature bin, with the label in higher bits.
    """

    def __init__(
        self, bins: np.ndarray, labels: np.ndarray, n_rows: np.ndarray, n_classes: int
    ):
        self.n_classes = n_classes
        self.n_bins = bins.max(axis=0) + 1
        codes = sum(field << 8 * byte for byte, field in enumerate([*bins.T, labels]))
        self.codes, inverse = np.unique(codes, return_inverse=True)
        self.n_rows = np.bincount(inverse, n_rows)

    def labels_of(self, codes: np.ndarray) -> np.ndarray:
        """Extract the label from each packed code."""
        return codes >> 8 * len(self.n_bins)


def _extract_bins(codes: np.ndarray, feature: int | np.ndarray) -> np.ndarray:
    return codes >> 8 * feature & 0xFF


def _find_best_splits(
    histogram: np.ndarray, class_counts: np.ndarray, min_leaf: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best purity and split bin for each node of a (class, node, bin) histogram.

    Bins up to and including the split bin go left. Purity is the row count minus the weighted Gini
    impurity, or -inf if no split leaves `min_leaf` rows on both sides. The non-empty bins of all
    nodes are scanned as one flat array.
    """
    n_classes, _, n_bins = histogram.shape
    histogram = histogram.reshape(n_classes, -1)
    nonempty = np.flatnonzero((histogram > 0).any(axis=0))
    node = nonempty // n_bins
    right = class_counts.cumsum(axis=1).take(node, axis=1) - histogram.take(
        nonempty, axis=1
    ).cumsum(axis=1)
    left = class_counts.take(node, axis=1) - right
    n_left = left.sum(axis=0)
    n_right = right.sum(axis=0)
    purity = (left**2).sum(axis=0) / n_left + (right**2).sum(axis=0) / np.maximum(
        n_right, 1
    )
    purity[np.minimum(n_left, n_right) < min_leaf] = -np.inf

    # A node's last bin has no rows to its right, which marks the boundary with the next node.
    node_starts = np.append(0, np.flatnonzero(n_right == 0)[:-1] + 1)
    best_purity = np.maximum.reduceat(purity, node_starts)
    best_idx = np.maximum.reduceat(
        (purity == best_purity.take(node)) * np.arange(len(node)), node_starts
    )
    # Place the split midway between the best bin and the next non-empty bin.
    next_nonempty = nonempty.take(best_idx + 1, mode="clip")
    return best_purity, (nonempty[best_idx] + next_nonempty - 1) // 2 % n_bins


def _choose_splits(
    cells: Cells,
    samples: _NodeSamples,
    class_counts: np.ndarray,
    parameters: ForestParameters,
    random_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and split bin from a random subset of features.

    The subset consists of the splittable features with the lowest `random_keys`.
    """
    node, code, weight = samples
    class_node_idx = cells.labels_of(code) * class_counts.shape[1] + node
    candidates = []
    for feature_idx, n_bins in enumerate(cells.n_bins):
        flat_idx = class_node_idx * n_bins + _extract_bins(code, feature_idx)
        histogram = np.bincount(flat_idx, weight, class_counts.size * n_bins).reshape(
            *class_counts.shape, n_bins
        )
        candidates.append(
            _find_best_splits(histogram, class_counts, parameters.min_leaf)
        )
    purity, candidate_bins = map(np.stack, zip(*candidates))

    masked_keys = np.where(np.isfinite(purity), random_keys, np.inf)
    key_cutoff = np.sort(masked_keys, axis=0)[
        parameters.features_per_split(len(purity)) - 1
    ]
    feature = np.where(masked_keys <= key_cutoff, purity, -np.inf).argmax(axis=0)
    split_bin = candidate_bins[feature, np.arange(len(feature))]
    return np.where(np.isfinite(purity).any(axis=0), feature, LEAF), split_bin


def _select_node_samples(node_mask: np.ndarray, samples: _NodeSamples) -> _NodeSamples:
    """Filter samples to the nodes in `node_mask` and reindex those nodes from zero."""
    if node_mask.all():
        return samples
    sample_mask = node_mask[samples[0]]
    node, code, weight = (column[sample_mask] for column in samples)
    return (np.cumsum(node_mask) - 1)[node], code, weight


def grow_trees(
    cells: Cells, parameters: ForestParameters, rngs: Sequence[np.random.Generator]
) -> Forest:
    """Grow one tree per random generator, processing all trees together level by level.

    Each tree uses only its own generator, so it is independent of the rest of the batch. A cell
    represents `n_rows` identical rows, so drawing its weight from Poisson(`n_rows`) is equivalent
    to bootstrapping each row independently.
    """
    bootstrap = np.stack([rng.poisson(cells.n_rows) for rng in rngs])
    bootstrap[~bootstrap.any(axis=1)] = cells.n_rows
    node, cell_idx = np.nonzero(bootstrap)
    code = cells.codes[cell_idx]
    weight = bootstrap[node, cell_idx].astype(float)

    levels = []
    tree_ids = np.arange(len(rngs))
    n_nodes = 0
    while level_size := len(tree_ids):
        class_node_idx = cells.labels_of(code) * level_size + node
        class_counts = np.bincount(
            class_node_idx, weight, cells.n_classes * level_size
        ).reshape(-1, level_size)
        has_min_rows = class_counts.sum(axis=0) >= max(
            parameters.min_split, 2 * parameters.min_leaf
        )
        can_split = (
            has_min_rows
            & ((class_counts > 0).sum(axis=0) > 1)
            & (len(levels) < parameters.max_depth)
        )
        samples = _select_node_samples(can_split, (node, code, weight))
        feature = np.full(level_size, LEAF)
        split_bin = np.zeros(level_size, dtype=np.int64)
        if can_split.any():
            n_splittable = np.bincount(tree_ids[can_split], minlength=len(rngs))
            random_keys = np.vstack(
                [
                    rng.random((n, len(cells.n_bins)))
                    for rng, n in zip(rngs, n_splittable)
                ]
            )
            best_splits = _choose_splits(
                cells, samples, class_counts[:, can_split], parameters, random_keys.T
            )
            feature[can_split], split_bin[can_split] = best_splits

        is_split = feature != LEAF
        n_nodes += level_size
        threshold = np.where(is_split, split_bin, 0.0)
        levels.append(
            (
                tree_ids,
                feature,
                threshold,
                n_nodes + 2 * (np.cumsum(is_split) - 1),
                class_counts.T,
            )
        )

        node, code, weight = _select_node_samples(is_split[can_split], samples)
        node = 2 * node + (
            _extract_bins(code, feature[is_split][node]) > split_bin[is_split][node]
        )
        tree_ids = np.repeat(tree_ids[is_split], 2)
    return _order_nodes_by_tree(*map(np.concatenate, zip(*levels)))


def _order_nodes_by_tree(tree_ids, feature, threshold, left, counts) -> Forest:
    """Sort level-ordered nodes by tree and remap their child indices."""
    order = np.argsort(tree_ids, kind="stable")
    inverse_order = np.argsort(order)
    is_split = feature[order] != LEAF
    left = np.where(is_split, inverse_order[np.where(is_split, left[order], 0)], LEAF)
    right = np.where(is_split, left + 1, LEAF)
    roots = inverse_order[: tree_ids.max() + 1]
    return Forest(roots, feature[order], threshold[order], left, right, counts[order])
