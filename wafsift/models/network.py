"""Autoencoder backpropagation and Adam updates, run by each training task on its data shard.

A network is stored as one flat parameter vector. Leading axes stack several networks with the same
architecture so they can be trained together.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Adam's moment decay rates (beta1, beta2) and the epsilon that prevents division by zero.
FIRST_DECAY = 0.9
SECOND_DECAY = 0.999
EPSILON = 1e-8

Layer = tuple[np.ndarray, np.ndarray]


def layer_widths(n_features: int, latent_dim: int) -> tuple[int, ...]:
    """Return the layer widths of an autoencoder whose bottleneck has `latent_dim` units."""
    return n_features, 2 * latent_dim, latent_dim, 2 * latent_dim, n_features


def pack_parameters(layers: Sequence[Layer]) -> np.ndarray:
    """Flatten the (weights[unit][input], biases[unit]) of all layers into one vector."""
    parts = (part for w, b in layers for part in (w.reshape(*b.shape[:-1], -1), b))
    return np.concatenate(list(parts), axis=-1)


def unpack_parameters(parameters: np.ndarray, widths: Sequence[int]) -> list[Layer]:
    """Split a flat vector into per-layer weights and biases; the inverse of `pack_parameters`."""
    layers, offset = [], 0
    for n_inputs, n_units in pairwise(widths):
        bias_start = offset + n_units * n_inputs
        weights = parameters[..., offset:bias_start].reshape(
            *parameters.shape[:-1], n_units, n_inputs
        )
        offset = bias_start + n_units
        layers.append((weights, parameters[..., bias_start:offset]))
    return layers


def initial_parameters(
    widths: Sequence[int], feature_means: np.ndarray, seed: int
) -> np.ndarray:
    """Initialize random weights, with biases fitted to `feature_means`.

    For that input, every hidden unit starts active and the reconstruction is exact. In layers this
    narrow, a few dead ReLUs at initialization would otherwise permanently degrade the network.
    """
    rng = np.random.default_rng(seed)
    layers, activation = [], feature_means
    for layer_no, (n_inputs, n_units) in enumerate(pairwise(widths), start=1):
        weights = rng.uniform(-1, 1, (n_units, n_inputs)) / np.sqrt(n_inputs)
        target = feature_means if layer_no == len(widths) - 1 else np.full(n_units, 0.1)
        layers.append((weights, target - weights @ activation))
        activation = target
    return pack_parameters(layers)


def loss_and_gradient(
    parameters: np.ndarray, widths: Sequence[int], batch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean squared reconstruction error of `batch` and its gradient."""
    layers = unpack_parameters(parameters, widths)
    inputs, output = [], batch
    for weights, biases in layers:
        inputs.append(np.maximum(output, 0) if inputs else output)
        output = inputs[-1] @ weights.mT + biases[..., None, :]
    error = output - batch

    gradients = []
    grad_output = error * (2 / batch.size)
    for (weights, _), layer_input in zip(reversed(layers), reversed(inputs)):
        gradients.append((grad_output.mT @ layer_input, grad_output.sum(axis=-2)))
        if layer_input is not batch:
            grad_output = (grad_output @ weights) * (layer_input > 0)
    return (error * error).sum(axis=(-2, -1)) / batch.size, pack_parameters(
        gradients[::-1]
    )


class Adam(NamedTuple):
    """Adam optimizer state: the parameters, moment estimates and step count."""

    parameters: np.ndarray
    first_moment: np.ndarray
    second_moment: np.ndarray
    steps: float

    @classmethod
    def start(cls, parameters: np.ndarray) -> Adam:
        """Return the initial state, with both moments set to zero."""
        return cls(
            parameters, np.zeros_like(parameters), np.zeros_like(parameters), 0.0
        )

    def step(self, gradient: np.ndarray, learning_rate: float | np.ndarray) -> Adam:
        """Return the state after one bias-corrected update."""
        steps = self.steps + 1
        first_moment = FIRST_DECAY * self.first_moment + (1 - FIRST_DECAY) * gradient
        second_moment = (
            SECOND_DECAY * self.second_moment + (1 - SECOND_DECAY) * gradient * gradient
        )
        denominator = np.sqrt(second_moment / (1 - SECOND_DECAY**steps)) + EPSILON
        update = learning_rate * (first_moment / (1 - FIRST_DECAY**steps)) / denominator
        return Adam(self.parameters - update, first_moment, second_moment, steps)


def train_epoch(
    state: Adam,
    widths: Sequence[int],
    rows: np.ndarray,
    learning_rate: np.ndarray,
    batch_size: int,
) -> tuple[Adam, np.ndarray]:
    """Run one Adam step per mini-batch of `rows`. Returns the new state and mean training loss."""
    mean_loss = np.zeros(state.parameters.shape[:-1])
    for start in range(0, len(rows), batch_size):
        batch = rows[start : start + batch_size]
        loss, gradient = loss_and_gradient(state.parameters, widths, batch)
        state = state.step(gradient, learning_rate)
        mean_loss += loss * (len(batch) / len(rows))
    return state, mean_loss
