"""Triage lists, site reports and alerts for analysts and downstream systems."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafsift.concurrency import run_concurrently
from wafsift.detectors import with_traversal_verdicts
from wafsift.functions.predicates import has_client_ip, is_finding, is_rule_hit
from wafsift.inputs import Inputs
from wafsift.jobs.alerts import queue_alerts
from wafsift.models.autoencoder import with_anomaly_flag, with_anomaly_score
from wafsift.models.forest_scoring import with_forest_scores
from wafsift.operators.alerts import traversal_payloads
from wafsift.operators.behavior import behavior_windows, explode_hosts
from wafsift.operators.evaluation import (
    outcomes_by_threshold,
    with_precision_and_recall,
)
from wafsift.operators.percentiles import exact_percentiles
from wafsift.operators.training_set import (
    feature_counts,
    labelled_logs,
    with_url_features,
)
from wafsift.plans import DEFAULT_LOG_CUTS, Data
from wafsift.sources.workspace import materialize, new_folder
from wafsift.stores.outbox import Outbox


def client_detection_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize all three detectors' findings per client and count the detectors triggered."""
    inputs = Inputs.of(spark, data)
    logs = inputs.logs().filter(has_client_ip())
    sites, hosting, forest, autoencoder = run_concurrently(
        spark, inputs.sites, inputs.hosting, inputs.forest, inputs.autoencoder
    )
    traversal_stats = (
        with_traversal_verdicts(logs, forest)
        .groupBy("client_ip")
        .agg(
            F.count("*").alias("n_requests"),
            F.sum("dir_trav_prediction").alias("rule_hits"),
            F.sum("forest_prediction").alias("forest_hits"),
        )
    )
    recon_stats = (
        with_anomaly_flag(behavior_windows(logs, sites), autoencoder)
        .groupBy("client_ip")
        .agg(
            F.count_if("is_anomaly").alias("anomalous_windows"),
            F.max("anomaly_score").alias("max_anomaly_score"),
        )
    )
    clients = traversal_stats.join(recon_stats, "client_ip", "left").fillna(
        0, "anomalous_windows"
    )
    count_expr = (
        "int(rule_hits + forest_hits > 0) + int(anomalous_windows > 0) + int(is_vps)"
    )
    enriched = hosting.attach(clients)
    return enriched.selectExpr(
        *clients.columns, "is_vps", f"{count_expr} AS n_detectors"
    )


def site_daily_report(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate behaviour windows into daily traffic and finding counts per active site.

    Logs without a client IP are also windowed. They count as traffic but never as anomalies.
    """
    inputs = Inputs.of(spark, data)
    logs = inputs.logs().withColumn("client", F.struct("client_ip"))
    sites, hosting, autoencoder = run_concurrently(
        spark, inputs.sites, inputs.hosting, inputs.autoencoder
    )
    hits = F.count_if(is_rule_hit()).alias("hits")
    client_stats = (
        with_anomaly_flag(
            behavior_windows(logs, sites, actor="client", also=[hits]), autoencoder
        )
        .groupBy(
            "host_name", F.expr("date(window_start) AS log_date"), "client.client_ip"
        )
        .agg(
            F.sum("total_requests").alias("logs"),
            F.sum("hits").alias("hits"),
            F.count_if("is_anomaly").alias("anomalies"),
        )
    )
    return (
        hosting.attach(client_stats)
        .groupBy("host_name", "log_date")
        .agg(
            F.sum("logs").alias("n_requests"),
            F.count_if(has_client_ip()).alias("n_clients"),
            F.count_if("is_vps").alias("vps_clients"),
            F.sum("hits").alias("rule_hits"),
            F.expr("sum(if(client_ip IS NULL, 0, anomalies)) AS anomalous_windows"),
        )
    )


def alert_payloads(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write all traversal findings to an outbox as JSON payloads of at most 1,000 records."""
    outbox = Outbox(spark, output or new_folder(spark, "outbox"))
    outbox.put(traversal_payloads(Inputs.of(spark, data).logs()))
    return outbox.payloads().drop("finding_ids", "payload_id", "log_date")


def detector_alerts_job(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    cuts: Sequence[datetime] = DEFAULT_LOG_CUTS,
) -> DataFrame:
    """Queue one alert per finding from all three detectors, in the first batch containing it."""
    output = output or new_folder(spark, "alerts")
    return queue_alerts(
        Inputs.of(spark, data), output, [*cuts, datetime.max]
    ).rows.select(
        "anomaly",
        "log_id",
        "client_ip",
        "host_name",
        "window_start",
        "batch_no",
        "url_path",
        "anomaly_score",
        "user_id",
        "vps_provider",
        "payload_id",
    )


def threshold_tradeoff(spark: SparkSession, data: Data) -> DataFrame:
    """Compute confusion counts, precision and recall per forest threshold and recon percentile."""
    inputs = Inputs.of(spark, data)
    percentages = range(1, 100)

    def evaluate_forest() -> DataFrame:
        counts = feature_counts(
            with_url_features(labelled_logs(inputs.logs())), "dir_trav"
        )
        scored = with_forest_scores(counts, inputs.forest())
        eval_df = scored.selectExpr(
            "probability AS score", "dir_trav AS actual", "n_rows"
        )
        outcomes = outcomes_by_threshold(eval_df, [pct / 100 for pct in percentages])
        return outcomes.selectExpr("'forest' AS detector", "*")

    def evaluate_recon() -> DataFrame:
        label_col = (F.count_if(is_finding()) > 0).cast("int").alias("actual")
        windows = behavior_windows(inputs.logs(), inputs.sites(), also=[label_col])
        scored = with_anomaly_score(windows, inputs.autoencoder())
        eval_df = materialize(
            scored.selectExpr("anomaly_score AS score", "actual", "1 AS n_rows")
        )
        outcomes = outcomes_by_threshold(
            eval_df, exact_percentiles(eval_df, "score", percentages)
        )
        return outcomes.selectExpr("'recon' AS detector", "*")

    forest_outcomes, recon_outcomes = run_concurrently(
        spark, evaluate_forest, evaluate_recon
    )
    return with_precision_and_recall(forest_outcomes.union(recon_outcomes))
