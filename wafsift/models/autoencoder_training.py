"""Distributed training and hyperparameter tuning for autoencoders.

Scaled rows are hash-partitioned into shards of bounded size. In each epoch, every shard runs
mini-batch Adam from the shared state, and the states are then averaged, weighted by shard size
(iterative parameter mixing: McDonald, Hall and Mann, 2010). Tasks return only these few hundred
values. There is always one shard per `shard_rows` rows, so the same data and parameters produce
the same weights on any cluster.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.models.autoencoder import Autoencoder
from wafsift.models.network import (
    Adam,
    initial_parameters,
    layer_widths,
    loss_and_gradient,
    pack_parameters,
    train_epoch,
    unpack_parameters,
)
from wafsift.models.partition_sums import FAN_IN, Arrays, add_arrays, sum_over_batches
from wafsift.models.scaling import Scaling
from wafsift.models.search import latin_hypercube, scale_to_int_range
from wafsift.models.versions import ModelError
from wafsift.operators.sampling import FOLDS
from wafsift.session import SEED
from wafsift.sources.files import Journal
from wafsift.sources.workspace import (
    materialize,
    materialize_with_metrics,
    create_local_dataframe,
)

# Search space: the number of trials and the (min, max) range of each hyperparameter.
TRIALS = 15
LATENT_WIDTH = (3, 5)
LEARNING_RATE = (1e-4, 1e-2)

# Rows per shard. Smaller shards mean more tasks and fewer steps between averaging rounds.
SHARD_ROWS = 20_000

_GRADIENT_CHUNK_ROWS = 4096


@dataclass(frozen=True)
class TrainingParameters:
    """Training hyperparameters. `ld` is the latent dimension and `lr` is the Adam learning rate."""

    ld: int = 4
    lr: float = 0.001
    epochs: int = 20
    batch_size: int = 64
    seed: int = SEED


class Shards:
    """Scaled rows, checkpointed as one matrix per partition so each epoch can read them in bulk.

    `df` is scanned twice. Its `fold` column, if present, is kept for cross-validation.
    """

    def __init__(
        self,
        df: DataFrame,
        ids: Sequence[str],
        scaling: Scaling,
        shard_rows: int = SHARD_ROWS,
    ):
        self.spark = df.sparkSession
        self.scaling = scaling
        self.n_rows = df.count()
        self.count = max(math.ceil(self.n_rows / shard_rows), 1)
        fold = F.col("fold") if "fold" in df.columns else F.lit(-1)
        scaled_df = df.select(
            F.xxhash64(*ids).alias("_draw"),
            fold.cast("double").alias("fold"),
            *(column.alias(name) for name, column in scaling.columns().items()),
        )
        sharded_df = scaled_df.repartition(self.count, "_draw").sortWithinPartitions(
            *scaled_df.columns
        )
        matrices_df = sharded_df.drop("_draw").mapInArrow(
            _batches_to_matrix, "matrix binary"
        )
        matrices_df, metrics = materialize_with_metrics(
            matrices_df.withColumn("task", F.spark_partition_id()),
            digest=F.bit_xor(F.xxhash64("matrix")),
        )
        self.digest = metrics["digest"]
        self._copies = {1: matrices_df}

    def total(self, summarize: Callable[[np.ndarray, np.ndarray], Arrays]) -> Arrays:
        """Sum `summarize(scaled_rows, folds)` over all shards."""
        return self.total_in_lanes(lambda rows, folds, _: summarize(rows, folds), 1)

    def lanes_for(self, n_work_items: int) -> int:
        """Return the number of lanes (parallel tasks per shard) for independent work items.

        Up to `FAN_IN` tasks are summed in a fixed order, so the lane count never affects results.
        """
        tasks_per_shard = math.ceil(
            2 * self.spark.sparkContext.defaultParallelism / self.count
        )
        return max(min(n_work_items, tasks_per_shard, FAN_IN // self.count), 1)

    def total_in_lanes(
        self, summarize: Callable[[np.ndarray, np.ndarray, int], Arrays], lanes: int
    ) -> Arrays:
        """Sum `summarize(rows, folds, lane)`, running one task per shard and lane."""
        width = 1 + len(self.scaling.features)
        n_tasks = self.count * lanes
        if lanes not in self._copies:
            task_ids = F.expr(
                f"explode(sequence(task * {lanes}, task * {lanes} + {lanes - 1}))"
            )
            replicated_df = self._copies[1].withColumn("task", task_ids)
            self._copies[lanes] = materialize(
                replicated_df.repartitionById(n_tasks, "task")
            )

        def summarize_shard(batch: pa.RecordBatch) -> Arrays:
            matrix = np.frombuffer(batch["matrix"][0].as_buffer()).reshape(-1, width)
            return summarize(
                matrix[:, 1:], matrix[:, 0], batch["task"][0].as_py() % lanes
            )

        return sum_over_batches(self._copies[lanes], summarize_shard, n_tasks)

    def mean_row(self) -> np.ndarray:
        """Compute the mean of each scaled feature."""
        return self.total(lambda rows, _: [rows.sum(axis=0)])[0] / self.n_rows


def _batches_to_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = [
        np.column_stack([np.asarray(column) for column in b.columns]) for b in batches
    ]
    if chunks:
        yield pa.record_batch({"matrix": [np.concatenate(chunks).tobytes()]})


@dataclass(frozen=True)
class _ModelGroup:
    """Networks that differ only in learning rate, trained on all rows outside the held-out fold."""

    widths: tuple[int, ...]
    rates: tuple[float, ...]
    held_out: int | None = None

    def start(self, feature_means: np.ndarray, seed: int) -> Adam:
        parameters = initial_parameters(self.widths, feature_means, seed)
        return Adam.start(np.tile(parameters, (len(self.rates), 1)))


def _run_epochs(
    shards: Shards,
    groups: Sequence[_ModelGroup],
    states: Sequence[Adam],
    epochs: Sequence[int],
    parameters: TrainingParameters,
) -> tuple[list[Adam], list[np.ndarray]]:
    """Train all model groups for `epochs` on each shard and average the states, in one Spark job.

    Returns each group's optimizer state and its training losses from the final epoch.
    """
    lanes = shards.lanes_for(len(groups))

    def train_shard(rows: np.ndarray, folds: np.ndarray, lane: int) -> Arrays:
        sums = []
        for index, (group, state) in enumerate(zip(groups, states)):
            if index % lanes != lane:
                sums += [np.zeros(())] * (2 + len(state))
                continue
            train_rows = (
                rows if group.held_out is None else rows[folds != group.held_out]
            )
            learning_rates = np.array(group.rates)[:, None]
            for epoch in epochs:
                shuffled = np.random.default_rng([parameters.seed, epoch]).permutation(
                    train_rows
                )
                state, loss = train_epoch(
                    state, group.widths, shuffled, learning_rates, parameters.batch_size
                )
            sums += [
                len(train_rows) * np.asarray(value) for value in (1.0, loss, *state)
            ]
        return sums

    sums = shards.total_in_lanes(train_shard, lanes)
    averaged_states = []
    losses = []
    arrays_per_group = len(sums) // len(groups)
    for offset in range(0, len(sums), arrays_per_group):
        n_rows, loss, *state = sums[offset : offset + arrays_per_group]
        averaged_states.append(Adam(*(value / n_rows for value in state)))
        losses.append(loss / n_rows)
    return averaged_states, losses


def _run_with_checkpoints(
    shards: Shards,
    checkpoint_dir: str,
    config: object,
    n_steps: int,
    init_state: Callable[[], Adam],
    run_step: Callable[[Adam, int], tuple[Adam, float]],
) -> tuple[Adam, list[float]]:
    """Run `n_steps` steps, checkpointing after each and resuming from the latest checkpoint.

    Checkpoints are keyed by a hash of the data and `config`, so a run never resumes from a
    checkpoint written with different inputs.
    """
    run_id = hashlib.sha256(
        repr((shards.digest, shards.n_rows, config)).encode()
    ).hexdigest()[:16]
    journal = Journal(shards.spark, f"{checkpoint_dir}/{run_id}")
    checkpoint = journal.latest()
    state = Adam(*map(np.array, checkpoint["state"])) if checkpoint else init_state()
    losses = checkpoint["losses"] if checkpoint else []
    for step in range(len(losses), n_steps):
        state, loss = run_step(state, step)
        losses.append(loss)
        journal.append(
            {"losses": losses, "state": [np.asarray(value).tolist() for value in state]}
        )
    return state, losses


def _train_model_groups(
    shards: Shards, groups: Sequence[_ModelGroup], parameters: TrainingParameters
) -> list[Adam]:
    """Train all model groups in shared passes. A single shard needs no averaging between epochs."""
    feature_means = shards.mean_row()
    epochs = range(parameters.epochs)
    states = [group.start(feature_means, parameters.seed) for group in groups]
    for job_epochs in [epochs] if shards.count == 1 else ([epoch] for epoch in epochs):
        states, _ = _run_epochs(shards, groups, states, job_epochs, parameters)
    return states


def _single_model_group(shards: Shards, parameters: TrainingParameters) -> _ModelGroup:
    if not shards.n_rows:
        raise ModelError("there are no rows to train on")
    return _ModelGroup(
        layer_widths(len(shards.scaling.features), parameters.ld), (parameters.lr,)
    )


def fit_autoencoder(
    shards: Shards, parameters: TrainingParameters = TrainingParameters()
) -> Autoencoder:
    """Train an autoencoder to reconstruct the scaled rows. The returned model has no threshold."""
    group = _single_model_group(shards, parameters)
    (state,) = _train_model_groups(shards, [group], parameters)
    return Autoencoder(
        shards.scaling,
        unpack_parameters(state.parameters[0], group.widths),
        parameters.lr,
    )


def fit_autoencoder_resumably(
    shards: Shards,
    checkpoint_dir: str,
    parameters: TrainingParameters = TrainingParameters(),
) -> tuple[Autoencoder, list[float]]:
    """Train like `fit_autoencoder`, checkpointing each completed epoch to `checkpoint_dir`.

    Returns the same model, along with the training loss for each epoch.
    """
    group = _single_model_group(shards, parameters)

    def init_state() -> Adam:
        return group.start(shards.mean_row(), parameters.seed)

    def run_step(state: Adam, epoch: int) -> tuple[Adam, float]:
        (state,), (loss,) = _run_epochs(shards, [group], [state], [epoch], parameters)
        return state, loss.item()

    state, losses = _run_with_checkpoints(
        shards, checkpoint_dir, parameters, parameters.epochs, init_state, run_step
    )
    layers = unpack_parameters(state.parameters[0], group.widths)
    return Autoencoder(shards.scaling, layers, parameters.lr), losses


def continue_training(
    shards: Shards, model: Autoencoder, checkpoint_dir: str, epochs: int = 20
) -> tuple[Autoencoder, list[float]]:
    """Fine-tune `model` with one full-batch Adam step per epoch.

    `shards` must use the model's scaling bounds. Returns the new model and the mean anomaly
    score after 0 to `epochs` steps. Completed epochs are checkpointed to `checkpoint_dir`.
    """
    widths = model.widths
    start_parameters = pack_parameters(model.layers)

    def run_step(state: Adam, step: int) -> tuple[Adam, float]:
        parameters = state.parameters

        def sum_loss_and_gradient(rows: np.ndarray, _: np.ndarray) -> Arrays:
            chunks = np.array_split(rows, math.ceil(len(rows) / _GRADIENT_CHUNK_ROWS))
            return add_arrays(
                [
                    len(chunk) * value
                    for value in loss_and_gradient(parameters, widths, chunk)
                ]
                for chunk in chunks
            )

        loss, gradient = (
            total / shards.n_rows for total in shards.total(sum_loss_and_gradient)
        )
        return state.step(gradient, model.lr) if step < epochs else state, float(loss)

    config = (start_parameters.tolist(), model.lr, epochs)
    state, losses = _run_with_checkpoints(
        shards,
        checkpoint_dir,
        config,
        epochs + 1,
        lambda: Adam.start(start_parameters),
        run_step,
    )
    return (
        replace(
            model, layers=unpack_parameters(state.parameters, widths), version=None
        ),
        losses,
    )


def draw_candidates(
    trials: int = TRIALS, base: TrainingParameters = TrainingParameters()
) -> list[TrainingParameters]:
    """Sample latent dimensions and log-scaled learning rates using a Latin hypercube."""
    min_lr, max_lr = LEARNING_RATE
    return [
        replace(
            base,
            ld=scale_to_int_range(ld_frac, LATENT_WIDTH),
            lr=min_lr * (max_lr / min_lr) ** lr_frac,
        )
        for ld_frac, lr_frac in latin_hypercube(trials, 2, base.seed)
    ]


def tune_autoencoder(
    shards: Shards,
    trials: int = TRIALS,
    base: TrainingParameters = TrainingParameters(),
) -> tuple[TrainingParameters, DataFrame]:
    """Cross-validate all candidates in shared passes over `shards`, which must have folds.

    Returns the candidate with the lowest mean validation error (the first in a tie) and a report
    with one row per trial, where `score` is the negated error.
    """
    if shards.n_rows < FOLDS:
        raise ModelError(
            f"cross-validation needs at least {FOLDS} rows, not {shards.n_rows}"
        )
    candidates = draw_candidates(trials, base)
    trial_ids_by_group, groups = [], []
    for ld in sorted({candidate.ld for candidate in candidates}):
        trial_ids = [i for i, candidate in enumerate(candidates) if candidate.ld == ld]
        widths = layer_widths(len(shards.scaling.features), ld)
        for fold in range(FOLDS):
            trial_ids_by_group.append(trial_ids)
            groups.append(
                _ModelGroup(widths, tuple(candidates[i].lr for i in trial_ids), fold)
            )
    states = _train_model_groups(shards, groups, base)

    def sum_validation_errors(rows: np.ndarray, folds: np.ndarray) -> Arrays:
        errors = np.zeros((trials, FOLDS))
        for trial_ids, group, state in zip(trial_ids_by_group, groups, states):
            validation_rows = rows[folds == group.held_out]
            if len(validation_rows):
                loss, _ = loss_and_gradient(
                    state.parameters, group.widths, validation_rows
                )
                errors[trial_ids, group.held_out] = loss * len(validation_rows)
        return [errors, np.bincount(folds.astype(int), minlength=FOLDS)]

    errors = np.divide(*shards.total(sum_validation_errors)).tolist()
    scores = [-sum(fold_errors) / FOLDS for fold_errors in errors]
    best_index = scores.index(max(scores))
    report = [
        (
            i + 1,
            candidates[i].ld,
            candidates[i].lr,
            *errors[i],
            scores[i],
            i == best_index,
        )
        for i in range(trials)
    ]
    columns = [
        "trial int, ld int, lr double",
        *(f"mse_{fold + 1} double" for fold in range(FOLDS)),
        "score double, is_best boolean",
    ]
    return candidates[best_index], create_local_dataframe(
        shards.spark, report, ", ".join(columns)
    )
