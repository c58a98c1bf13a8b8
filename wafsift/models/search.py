"""Candidate sampling for parallel hyperparameter search."""

from __future__ import annotations

import numpy as np


def latin_hypercube(n_samples: int, n_dimensions: int, seed: int) -> list[list[float]]:
    """Sample points in the unit hypercube, one in each of `n_samples` equal strata per axis."""
    rng = np.random.default_rng(seed)
    strata = np.column_stack([rng.permutation(n_samples) for _ in range(n_dimensions)])
    return ((strata + rng.random(strata.shape)) / n_samples).tolist()


def scale_to_int_range(fraction: float, bounds: tuple[int, int]) -> int:
    """Map `fraction` in [0, 1) to an integer within the inclusive `bounds`."""
    low, high = bounds
    return low + int(fraction * (high - low + 1))
