"""Min-max scaling with native column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wafsift.models.versions import ModelError
from wafsift.sources.files import Journal


@dataclass(frozen=True)
class Scaling:
    """Maps each feature's `minimum` to 0 and its `maximum` to 1, without clipping.

    A constant feature has divisor 1, so its fitted value maps to 0. Null inputs are treated as 0.
    """

    features: Sequence[str]
    minimum: Sequence[float]
    maximum: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaling | None:
        """Compute each feature's bounds from `df`. Returns None if `df` is empty."""
        bounds = df.selectExpr(
            *(
                f"array({', '.join(f'{agg}(double(coalesce({name}, 0)))' for name in features)})"
                for agg in ("min", "max")
            )
        ).first()
        return None if bounds[0][0] is None else cls(list(features), *bounds)

    @classmethod
    def identity(cls, features: Sequence[str]) -> Scaling:
        """Return a scaler that leaves values unchanged."""
        return cls(list(features), [0.0] * len(features), [1.0] * len(features))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Scaling:
        """Load the latest bounds saved in `directory`."""
        saved = Journal(spark, directory).latest()
        if saved is None:
            raise ModelError(f"no scaling bounds are stored in {directory}")
        return cls(**saved)

    def save(self, spark: SparkSession, directory: str) -> None:
        """Append the bounds to the journal in `directory` as a JSON file."""
        Journal(spark, directory).append(asdict(self))

    def columns(self) -> dict[str, Column]:
        """Return the scaled feature expressions, keyed by `scaled_<feature>`."""
        return {
            f"scaled_{name}": F.expr(
                f"(coalesce({name}, 0) - {low!r}D) / {(high - low) or 1.0!r}D"
            )
            for name, low, high in zip(
                self.features, self.minimum, self.maximum, strict=True
            )
        }
