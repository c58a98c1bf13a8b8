"""Binary classification metrics for 0/1 predictions and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafsift.sources.workspace import create_local_dataframe

# Outcome -> (actual, predicted).
OUTCOMES = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}


def outcome_counts(actual: str, predicted: str, weight: str = "1") -> list[Column]:
    """Return aggregates that count the four `OUTCOMES`, weighting each row by `weight`."""
    return [
        F.zeroifnull(
            F.expr(
                f"sum({weight}) FILTER (WHERE {actual} = {label} AND {predicted} = {pred})"
            )
        ).alias(outcome)
        for outcome, (label, pred) in OUTCOMES.items()
    ]


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 if the denominator is 0 or either is null."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def accuracy() -> Column:
    """Compute the fraction of correct predictions from the `outcome_counts` columns."""
    return safe_divide("true_positives + true_negatives", " + ".join(OUTCOMES))


def with_precision_and_recall(outcomes: DataFrame) -> DataFrame:
    """Add `precision` and `recall`, computed from the `outcome_counts` columns."""
    return outcomes.withColumns(
        {
            "precision": safe_divide(
                "true_positives", "true_positives + false_positives"
            ),
            "recall": safe_divide("true_positives", "true_positives + false_negatives"),
        }
    )


def outcomes_by_threshold(
    scored: DataFrame, thresholds: Sequence[float | None]
) -> DataFrame:
    """Count the `OUTCOMES` at each threshold, treating scores above it as positive.

    `thresholds` must be ascending and are numbered from 1 in `setting`. `scored` needs the columns
    `score`, `actual` (0/1) and `n_rows`. A single pass buckets rows by the number of thresholds
    they exceed.
    """
    cutoffs = F.lit(list(thresholds)).cast("array<double>")
    exceeded = F.size(F.filter(cutoffs, lambda cutoff: F.col("score") > cutoff))
    counts = (
        scored.groupBy("actual", exceeded.alias("exceeded")).sum("n_rows").collect()
    )
    rows = []
    for threshold_no, threshold in enumerate(thresholds, start=1):
        outcomes = dict.fromkeys(OUTCOMES.values(), 0)
        for actual, n_exceeded, n_rows in counts:
            outcomes[actual, int(n_exceeded >= threshold_no)] += n_rows
        rows.append((threshold_no, threshold, *outcomes.values()))
    schema = ", ".join(
        ["setting int, threshold double", *(f"{name} bigint" for name in OUTCOMES)]
    )
    return create_local_dataframe(scored.sparkSession, rows, schema)


def confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Unpivot one `outcome_counts` row into four rows of `actual`, `predicted` and `n_rows`."""
    cells = ", ".join(
        f"{label}, {pred}, {name}" for name, (label, pred) in OUTCOMES.items()
    )
    return outcomes.selectExpr(f"stack(4, {cells}) AS (actual, predicted, n_rows)")


def classification_report(outcomes: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, macro/weighted averages and accuracy."""
    classes = {
        "0": ("true_negatives", "false_negatives", "false_positives"),
        "1": ("true_positives", "false_positives", "false_negatives"),
    }
    columns = {"accuracy": accuracy(), "total": F.expr(" + ".join(OUTCOMES))}
    for label, (tp, fp, fn) in classes.items():
        columns[f"precision_{label}"] = safe_divide(tp, f"{tp} + {fp}")
        columns[f"recall_{label}"] = safe_divide(tp, f"{tp} + {fn}")
        columns[f"f1_{label}"] = safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}")
        columns[f"support_{label}"] = F.expr(f"{tp} + {fn}")

    def build_row(name: str, support_col: str, score_fn) -> Column:
        scores = [
            score_fn(metric).alias(metric) for metric in ("precision", "recall", "f1")
        ]
        return F.struct(
            F.lit(name).alias("report_row"),
            *scores,
            F.col(support_col).alias("support"),
        )

    report_rows = F.array(
        build_row("0", "support_0", lambda metric: F.col(f"{metric}_0")),
        build_row("1", "support_1", lambda metric: F.col(f"{metric}_1")),
        build_row("accuracy", "total", lambda metric: F.col("accuracy")),
        build_row(
            "macro avg",
            "total",
            lambda metric: safe_divide(f"{metric}_0 + {metric}_1", "2"),
        ),
        build_row(
            "weighted avg",
            "total",
            lambda metric: safe_divide(
                f"{metric}_0 * support_0 + {metric}_1 * support_1", "total"
            ),
        ),
    )
    return outcomes.withColumns(columns).select(F.inline(report_rows))
