"""Save, load and apply autoencoders. Scoring uses native column expressions in the JVM."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wafsift.models.network import Layer, layer_widths
from wafsift.models.scaling import Scaling
from wafsift.models.versions import ModelError, next_version
from wafsift.operators.behavior import METRICS
from wafsift.sources.schemas import SCHEMAS
from wafsift.sources.tables import Table
from wafsift.sources.workspace import create_local_dataframe


@dataclass(frozen=True, eq=False)
class Autoencoder:
    """A four-layer autoencoder with its scaling bounds and anomaly score threshold."""

    scaling: Scaling
    layers: Sequence[Layer]
    lr: float
    threshold: float | None = None
    version: str | None = None

    @property
    def ld(self) -> int:
        """The latent dimension (width of the bottleneck layer)."""
        return len(self.layers[1][1])

    @property
    def widths(self) -> tuple[int, ...]:
        """The width of the input and of each layer."""
        return layer_widths(len(self.scaling.features), self.ld)

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Compute the anomaly score for each row of unscaled features."""
        low = np.array(self.scaling.minimum)
        high = np.array(self.scaling.maximum)
        scaled = activations = (values - low) / np.where(high == low, 1, high - low)
        for weights, biases in self.layers:
            output = activations @ weights.T + biases
            activations = np.maximum(output, 0)
        return ((scaled - output) ** 2).mean(axis=1)

    def with_threshold(self, threshold: float | None) -> Autoencoder:
        """Return a copy with the given `threshold`, or this model if `threshold` is None."""
        return self if threshold is None else replace(self, threshold=float(threshold))

    @classmethod
    def from_row(cls, row: Row, features: Sequence[str] = METRICS) -> Autoencoder:
        """Deserialize a model. Raises `ModelError` if a field is missing or has the wrong shape."""
        model_features = row.asDict().get("metric_names", METRICS)
        if list(model_features) != list(features):
            raise ModelError(
                f"autoencoder {row.model_version} is for {model_features}, not {features}"
            )

        def parse(name: str, *shape: int) -> np.ndarray:
            try:
                values = np.array(row[name], dtype=float)
            except (TypeError, ValueError):
                values = np.array(np.nan)
            if values.shape != shape or not np.isfinite(values).all():
                raise ModelError(
                    f"autoencoder {row.model_version} is malformed:"
                    f" {name} should hold finite numbers of shape {shape}"
                )
            return values

        widths = layer_widths(len(features), int(parse("ld")))
        layers = [
            (parse(f"w{layer}", n_units, n_inputs), parse(f"b{layer}", n_units))
            for layer, (n_inputs, n_units) in enumerate(pairwise(widths), start=1)
        ]
        bounds = (
            parse(name, len(features)).tolist()
            for name in ("feature_min", "feature_max")
        )
        scaling = Scaling(list(features), *bounds)
        return cls(
            scaling,
            layers,
            float(parse("lr")),
            float(parse("threshold")),
            row.model_version,
        )


def load_autoencoder(
    models_df: DataFrame, features: Sequence[str] = METRICS
) -> Autoencoder:
    """Load the latest stored model. Raises `ModelError` if it is missing or malformed."""
    latest_row = models_df.orderBy(F.desc("model_version")).first()
    if latest_row is None:
        raise ModelError("no autoencoder is stored")
    return Autoencoder.from_row(latest_row, features)


def load_all_autoencoders(df: DataFrame) -> list[Autoencoder]:
    """Collect all stored models to the driver, oldest first. Each is only a few hundred values."""
    models = sorted(
        map(Autoencoder.from_row, df.collect()), key=lambda model: model.version
    )
    if not models:
        raise ModelError("no autoencoder is stored")
    return models


def save_autoencoder(store: Table, model: Autoencoder) -> Autoencoder:
    """Atomically save `model` as the latest version.

    Also stores `metric_names` if the model's features differ from the behaviour window metrics.
    """
    latest_version = (
        store.read().agg(F.max("model_version")).first()[0] if store.exists() else None
    )
    model = replace(model, version=next_version(latest_version))
    row = [model.version, model.ld, model.lr, model.threshold]
    row += [model.scaling.minimum, model.scaling.maximum]
    row += [array.tolist() for layer in model.layers for array in layer]
    model_df = create_local_dataframe(store.spark, [row], SCHEMAS["autoencoder_models"])
    if tuple(model.scaling.features) != METRICS:
        model_df = model_df.withColumn(
            "metric_names", F.lit(list(model.scaling.features))
        )
    store.append(model_df)
    return model


def parameter_table(spark: SparkSession, model: Autoencoder) -> DataFrame:
    """Return one row per parameter: 1-based `layer`, `unit`, `source` (-1 for bias), `weight`."""
    rows = [
        (layer, unit, source, weight)
        for layer, (weights, biases) in enumerate(model.layers, start=1)
        for unit, unit_parameters in enumerate(
            np.column_stack([biases, weights]).tolist()
        )
        for source, weight in enumerate(unit_parameters, start=-1)
    ]
    return create_local_dataframe(
        spark, rows, "layer int, unit int, source int, weight double"
    )


def _with_activations(
    df: DataFrame, model: Autoencoder
) -> tuple[DataFrame, list[tuple]]:
    """Add an activation column per unit. Also return (feature, scaled col, output col) tuples."""
    scaled = {f"_{name}": column for name, column in model.scaling.columns().items()}
    df, inputs = df.withColumns(scaled), list(scaled)
    for layer, (weights, biases) in enumerate(model.layers, start=1):
        activations = {}
        for unit, (unit_weights, bias) in enumerate(
            zip(weights.tolist(), biases.tolist())
        ):
            terms = [
                f"{weight!r}D * {name}" for weight, name in zip(unit_weights, inputs)
            ]
            total = " + ".join([*terms, f"{bias!r}D"])
            is_hidden = layer < len(model.layers)
            activations[f"_unit_{layer}_{unit}"] = (
                f"greatest({total}, 0D)" if is_hidden else total
            )
        df = df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in activations.items())
        )
        inputs = list(activations)
    return df, list(zip(model.scaling.features, scaled, inputs))


def _squared_error(scaled_col: str, output_col: str) -> str:
    return f"({scaled_col} - {output_col}) * ({scaled_col} - {output_col})"


def with_anomaly_score(
    df: DataFrame, model: Autoencoder, top_metric: bool = False
) -> DataFrame:
    """Add `anomaly_score`, the mean squared reconstruction error of the scaled features.

    If `top_metric` is set, also add the feature with the largest error (ties go to the first
    name in sort order).
    """
    wide_df, features = _with_activations(df, model)
    errors = {name: _squared_error(scaled, output) for name, scaled, output in features}
    exprs = [f"({' + '.join(errors.values())}) / {len(errors)} AS anomaly_score"]
    if top_metric:
        ranked = (
            f"struct(-{error} AS rank, '{name}' AS name)"
            for name, error in errors.items()
        )
        exprs.append(f"array_min(array({', '.join(ranked)})).name AS top_metric")
    # The one-element generator stops Catalyst from inlining the network into downstream filters.
    return wide_df.select(
        *df.columns, F.expr(f"inline(array(struct({', '.join(exprs)})))")
    )


def with_anomaly_flag(
    df: DataFrame, model: Autoencoder, top_metric: bool = False
) -> DataFrame:
    """Add `anomaly_score`, `model_version` and `is_anomaly`, using the model's stored threshold."""
    return with_anomaly_score(df, model, top_metric).withColumns(
        {
            "model_version": F.lit(model.version).cast("string"),
            "is_anomaly": F.col("anomaly_score") > model.threshold,
        }
    )


def with_reconstruction(df: DataFrame, model: Autoencoder) -> DataFrame:
    """Add the network's input and output as `scaled_<feature>` and `reconstructed_<feature>`."""
    wide_df, features = _with_activations(df, model)
    return wide_df.select(
        *df.columns,
        *(F.col(scaled).alias(f"scaled_{name}") for name, scaled, _ in features),
        *(F.col(output).alias(f"reconstructed_{name}") for name, _, output in features),
    )


def compare_versions(windows_df: DataFrame, models: Sequence[Autoencoder]) -> DataFrame:
    """Compute each model's mean score, anomaly count and overlap with the last one, in one pass."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(models), 4))
        for batch in batches:
            values = np.column_stack(batch.columns)
            last_flagged = models[-1].scores(values) > models[-1].threshold
            for totals, model in zip(sums, models):
                scores = model.scores(values)
                flagged = scores > model.threshold
                totals += (
                    len(scores),
                    scores.sum(),
                    flagged.sum(),
                    (flagged & last_flagged).sum(),
                )
        yield pa.record_batch([np.arange(len(models)), *sums.T], ["number", *sum_cols])

    sum_cols = ["n_windows", "total", "n_flagged", "n_shared"]
    schema = ", ".join(["number long", *(f"{name} double" for name in sum_cols)])
    models_df = create_local_dataframe(
        windows_df.sparkSession,
        [(index, model.version, model.ld) for index, model in enumerate(models)],
        "number long, model_version string, ld int",
    )
    n_windows, _, n_flagged, n_shared = (
        F.zeroifnull(F.sum(name)).cast("long").alias(name) for name in sum_cols
    )
    mean_score = F.try_divide(F.sum("total"), F.sum("n_windows")).alias("mean_score")
    return (
        models_df.join(
            windows_df.select(*METRICS).mapInArrow(summarize, schema), "number", "left"
        )
        .groupBy("model_version", "ld")
        .agg(n_windows, mean_score, n_flagged, n_shared)
    )


def reconstruction_errors(
    df: DataFrame, model: Autoencoder, keys: Sequence[str]
) -> DataFrame:
    """Return the scaled value, reconstruction and squared error per input row and `metric`."""
    wide_df, features = _with_activations(df, model)
    metric_structs = ", ".join(
        f"struct('{name}' AS metric, {scaled} AS scaled_value, {output} AS reconstructed_value)"
        for name, scaled, output in features
    )
    return wide_df.select(*keys, F.expr(f"inline(array({metric_structs}))")).selectExpr(
        "*", f"{_squared_error('scaled_value', 'reconstructed_value')} AS squared_error"
    )


def scaling_drift(df: DataFrame, scaling: Scaling, by: str) -> DataFrame:
    """Count out-of-bounds rows and summarize scaled values for each `by` group and `metric`."""
    metrics = ", ".join(
        f"""struct('{name}' AS metric, count(*) AS n_windows,
                   count_if({name} < {low!r}D) AS n_below, count_if({name} > {high!r}D) AS n_above,
                   avg(scaled_{name}) AS mean_scaled, max(scaled_{name}) AS max_scaled)"""
        for name, low, high in zip(scaling.features, scaling.minimum, scaling.maximum)
    )
    grouped = df.withColumns(scaling.columns()).groupBy(by)
    return grouped.agg(F.expr(f"array({metrics}) AS metrics")).select(
        by, F.inline("metrics")
    )
