"""Training examples for the URL classifiers, labelled with the firewall's verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wafsift.functions.predicates import has_timestamp, is_attack, is_benign, is_finding
from wafsift.functions.urls import URL_FEATURES, url_feature_columns
from wafsift.operators.ordering import earliest_log
from wafsift.operators.sampling import TEST_FRACTION

BENIGN_LABEL = "BENIGN"


def with_url_features(df: DataFrame) -> DataFrame:
    """Add the five `URL_FEATURES` columns, computed from `url_path`."""
    return df.withColumns(url_feature_columns(F.col("url_path")))


def feature_counts(examples: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows as `n_rows`, grouped by feature vector and `group_cols`.

    The five integer features have low cardinality, so the result is much smaller than the logs
    but is still sufficient to train, evaluate or explain a forest.
    """
    return examples.groupBy(*URL_FEATURES, *group_cols).agg(
        F.count("*").alias("n_rows")
    )


def labelled_logs(logs: DataFrame) -> DataFrame:
    """Set `dir_trav` to 1 for traversal attacks and 0 for benign traffic; drop all other logs."""
    return logs.filter(is_attack() | is_benign()).withColumn(
        "dir_trav", is_finding().cast("int")
    )


def attack_paths(logs: DataFrame) -> DataFrame:
    """Return the distinct non-null `url_path` values of traversal attacks."""
    return (
        logs.filter(is_attack() & F.isnotnull("url_path")).select("url_path").distinct()
    )


def training_set(logs: DataFrame) -> DataFrame:
    """Return all attacks and the earliest benign log per path, with `dir_trav` and URL features."""
    columns = ["log_id", "ts", "url_path"]
    attacks = logs.filter(is_attack()).select(*columns)
    benign = earliest_log(logs.filter(is_benign()).select(*columns), ["url_path"])
    return with_url_features(
        attacks.withColumn("dir_trav", F.lit(1)).union(
            benign.withColumn("dir_trav", F.lit(0))
        )
    )


def attack_type_examples(logs: DataFrame) -> DataFrame:
    """Return benign logs and named findings with features and a `label` (attack name or BENIGN)."""
    label = F.when(is_benign(), BENIGN_LABEL).when(
        is_finding(), F.col("attack_description")
    )
    labelled = logs.withColumn("label", label).filter("label IS NOT NULL")
    return with_url_features(labelled).select("log_id", "label", *URL_FEATURES)


def stage_counts(logs: DataFrame) -> DataFrame:
    """Return the row count after each `stage` of building and splitting the training set."""
    path_counts = labelled_logs(logs).groupBy("dir_trav", "url_path").count()
    totals = path_counts.agg(
        F.expr("coalesce(sum(count) FILTER (WHERE dir_trav = 1), 0) AS attack_logs"),
        F.expr("count(url_path) FILTER (WHERE dir_trav = 1) AS unique_attack_paths"),
        F.expr("coalesce(sum(count) FILTER (WHERE dir_trav = 0), 0) AS benign_logs"),
        F.expr("count_if(dir_trav = 0) AS unique_benign_logs"),
    )
    n_attacks = F.col("attack_logs")
    n_benign = F.col("unique_benign_logs")
    n_test = (
        F.round(n_attacks * TEST_FRACTION) + F.round(n_benign * TEST_FRACTION)
    ).cast("bigint")
    stages = totals.withColumns(
        {
            "merged": n_attacks + n_benign,
            "train": n_attacks + n_benign - n_test,
            "test": n_test,
        }
    )
    return stages.unpivot([], stages.columns, "stage", "n_rows")


def daily_feature_counts(logs: DataFrame, lookback_days: int) -> DataFrame:
    """Return feature counts for a daily backtest, by `log_date`, `split` and `dir_trav`.

    A day's "train" rows are the training set of the preceding `lookback_days` days, and its "test"
    rows are all of its own labelled logs. A benign path is carried forward only until its next
    occurrence, which deduplicates it within each training window without a second pass.
    Test rows also have `n_paths`, their distinct path count.
    """
    path_counts = (
        labelled_logs(logs.filter(has_timestamp()))
        .groupBy("url_path", "dir_trav", "log_date")
        .count()
    )
    next_date = F.lead("log_date").over(
        Window.partitionBy("url_path", "dir_trav").orderBy("log_date")
    )
    gap_days = F.when(F.col("dir_trav") == 0, F.datediff(next_date, "log_date"))
    return (
        with_url_features(
            path_counts.withColumn("reach", F.least(gap_days, F.lit(lookback_days)))
        )
        .selectExpr("*", "explode(sequence(0, reach)) AS ahead")
        .groupBy(
            F.expr("date_add(log_date, ahead) AS log_date"),
            F.expr("if(ahead = 0, 'test', 'train') AS split"),
            "dir_trav",
            *URL_FEATURES,
        )
        .agg(
            F.expr("sum(if(ahead > 0 AND dir_trav = 0, 1, count)) AS n_rows"),
            F.expr("count_if(ahead = 0) AS n_paths"),
        )
    )
