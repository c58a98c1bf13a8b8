"""Signature-based directory traversal detection and labelled training data for the classifier."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafsift.detectors import with_traversal_verdicts
from wafsift.functions.predicates import is_attack, is_rule_hit, client_ip_or_null
from wafsift.functions.urls import TRAVERSAL_SIGNATURES, URL_FEATURES, contains_any
from wafsift.inputs import Inputs
from wafsift.jobs.detection import run_traversal_detection
from wafsift.jobs.forest_training import export_labelled_logs
from wafsift.operators import sampling
from wafsift.operators.behavior import WINDOW_KEY, assign_windows
from wafsift.operators.training_set import (
    attack_paths,
    labelled_logs,
    stage_counts,
    training_set,
    with_url_features,
)
from wafsift.plans import DEFAULT_AS_OF, Data
from wafsift.sources.tables import Table
from wafsift.sources.workspace import new_folder


def traversal_detection_job(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Classify the previous day's first ten hours of logs with the rule and the latest forest."""
    output = output or new_folder(spark, "traversal-detection")
    return run_traversal_detection(Inputs.of(spark, data), as_of, output).rows


def url_features(spark: SparkSession, data: Data) -> DataFrame:
    """Extract the classifier's five URL features for each log."""
    return with_url_features(Inputs.of(spark, data).logs()).select(
        "log_id", *URL_FEATURES
    )


def traversal_rule_flags(spark: SparkSession, data: Data) -> DataFrame:
    """Return the signature rule's prediction for each log."""
    prediction_col = is_rule_hit().cast("int").alias("dir_trav_prediction")
    return Inputs.of(spark, data).logs().select("log_id", "url_path", prediction_col)


def unique_attack_paths(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write the distinct paths the firewall labelled as traversal to CSV and return them."""
    paths_table = Table(
        spark, output or new_folder(spark, "attack-paths"), file_format="csv"
    )
    paths_table.replace(attack_paths(Inputs.of(spark, data).logs()))
    return paths_table.read()


def traversal_training_set(spark: SparkSession, data: Data) -> DataFrame:
    """Return all attack logs and one benign log per path, with labels and features."""
    return training_set(Inputs.of(spark, data).logs())


def labeled_csv_export(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write the labelled logs to the two CSV exports and read them back."""
    output = output or new_folder(spark, "labelled-logs")
    return export_labelled_logs(Inputs.of(spark, data), output).rows


def stratified_split(spark: SparkSession, data: Data) -> DataFrame:
    """Split the training set 80/20, stratified by label."""
    labelled = traversal_training_set(spark, data).select("log_id", "dir_trav")
    return sampling.stratified_split(labelled, ["log_id"], "dir_trav").drop("fold")


def training_row_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Return the row count after each stage of training set preparation."""
    return stage_counts(Inputs.of(spark, data).logs())


def rule_pattern_hits(spark: SparkSession, data: Data) -> DataFrame:
    """Count the logs, paths and attacks each signature matches, plus its exclusive log matches."""
    path_counts = (
        Inputs.of(spark, data)
        .logs()
        .filter(is_rule_hit())
        .groupBy("url_path")
        .agg(F.count("*").alias("logs"), F.count_if(is_attack()).alias("attacks"))
    )
    hit_cols = {
        f"hit_{pattern_no}": contains_any(F.col("url_path"), [signature]).cast("bigint")
        for pattern_no, signature in enumerate(TRAVERSAL_SIGNATURES, start=1)
    }
    signature_stats = [
        F.struct(
            F.lit(pattern_no).alias("pattern_no"),
            F.lit(signature).alias("pattern"),
            F.expr(f"coalesce(sum({hit} * logs), 0) AS n_logs"),
            F.expr(
                f"coalesce(sum({hit} * logs) FILTER (WHERE signatures = 1), 0) AS n_only"
            ),
            F.expr(f"coalesce(sum({hit}), 0) AS n_paths"),
            F.expr(f"coalesce(sum({hit} * attacks), 0) AS n_attacks"),
        )
        for pattern_no, (signature, hit) in enumerate(
            zip(TRAVERSAL_SIGNATURES, hit_cols), start=1
        )
    ]
    matched = path_counts.withColumns(hit_cols).withColumn(
        "signatures", F.expr(" + ".join(hit_cols))
    )
    return matched.agg(F.array(*signature_stats).alias("lines")).select(
        F.inline("lines")
    )


def rule_label_disagreements(spark: SparkSession, data: Data) -> DataFrame:
    """Return the paths where the signature rule's prediction differs from the firewall's label."""
    labelled = labelled_logs(Inputs.of(spark, data).logs()).filter(
        "url_path IS NOT NULL"
    )
    mismatch_type = F.expr(
        "if(dir_trav = 1, 'missed_by_rule', 'missed_by_firewall') AS kind"
    )
    return (
        labelled.filter(is_rule_hit().cast("int") != F.col("dir_trav"))
        .groupBy(mismatch_type, "url_path")
        .agg(
            F.count("*").alias("n_logs"),
            F.count_distinct(client_ip_or_null()).alias("n_clients"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def traversal_window_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate traversal findings by client, site and five-minute window."""
    inputs = Inputs.of(spark, data)
    path_counts = assign_windows(inputs.logs()).groupBy(*WINDOW_KEY, "url_path").count()
    return (
        with_traversal_verdicts(path_counts, inputs.forest())
        .groupBy(*WINDOW_KEY)
        .agg(
            F.expr("sum(count) AS total_requests"),
            F.expr("count(url_path) AS distinct_urls"),
            F.expr("sum(count * dir_trav_prediction) AS rule_hits"),
            F.expr("sum(count * forest_prediction) AS forest_hits"),
            F.expr(
                "sum(count * greatest(dir_trav_prediction, forest_prediction)) AS flagged"
            ),
        )
        .filter("flagged > 0")
    )
