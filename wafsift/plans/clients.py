"""Client queries: user identification, IP ownership lookup and hosting provider detection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafsift.detectors import enrich_clients
from wafsift.functions.predicates import (
    has_client_ip,
    has_timestamp,
    is_error,
    is_rule_hit,
)
from wafsift.functions.urls import user_id
from wafsift.inputs import Inputs
from wafsift.jobs.backfill import backfill_vps
from wafsift.jobs.detection import run_vps_detection
from wafsift.operators.networks import with_provider
from wafsift.operators.ordering import earliest_log
from wafsift.operators.time_ranges import arrival_batches
from wafsift.plans import DEFAULT_AS_OF, DEFAULT_LOG_CUTS, Data
from wafsift.sources.workspace import new_folder
from wafsift.stores.clients import ClientRegistry


def vps_detection_job(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the clients of active sites in the last ten minutes, with user ID and VPS flag."""
    output = output or new_folder(spark, "vps-detection")
    return run_vps_detection(Inputs.of(spark, data), as_of, output).rows


def vps_detection_backfill(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Backfill VPS detection results for all historical scheduled runs."""
    return backfill_vps(
        Inputs.of(spark, data), output or new_folder(spark, "vps-backfill")
    ).rows


def first_log_per_client(spark: SparkSession, data: Data) -> DataFrame:
    """Return the earliest log for each client."""
    logs = Inputs.of(spark, data).logs().filter(has_client_ip())
    columns = ["client_ip", "log_id", "ts", "host_name", "country", "referrer"]
    return earliest_log(logs.select(*columns), ["client_ip"])


def referrer_user_ids(spark: SparkSession, data: Data) -> DataFrame:
    """Extract the user ID from each log's referrer."""
    return (
        Inputs.of(spark, data)
        .logs()
        .select("log_id", user_id(F.col("referrer")).alias("user_id"))
    )


def client_asn_lookup(spark: SparkSession, data: Data) -> DataFrame:
    """Look up the most specific network and its owner for each client IP."""
    inputs = Inputs.of(spark, data)
    return inputs.networks().attach(
        inputs.logs().filter(has_client_ip()).select("client_ip").distinct()
    )


def hosting_networks(spark: SparkSession, data: Data) -> DataFrame:
    """Return the networks owned by known hosting providers."""
    inputs = Inputs.of(spark, data)
    networks = with_provider(
        inputs.table("asn_networks"), inputs.table("vps_providers")
    )
    return networks.filter("provider IS NOT NULL")


def vps_flagged_logs(spark: SparkSession, data: Data) -> DataFrame:
    """Return all logs, flagging those whose client IP belongs to a hosting provider."""
    inputs = Inputs.of(spark, data)
    flagged = inputs.hosting().attach(inputs.logs().select("log_id", "client_ip"))
    return flagged.select("log_id", "client_ip", "is_vps", "vps_provider")


def vps_provider_traffic(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate daily traffic, rule hits and error ratio per hosting provider."""
    inputs = Inputs.of(spark, data)
    vps_logs = enrich_clients(
        inputs.logs().filter(has_timestamp()), inputs.hosting()
    ).filter("is_vps")
    return vps_logs.groupBy("log_date", "provider").agg(
        F.count("*").alias("n_requests"),
        F.count_distinct("client_ip").alias("n_clients"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_if(is_rule_hit()).alias("rule_hits"),
        (F.count_if(is_error()) / F.count("*")).alias("error_ratio"),
    )


def vps_user_accounts(spark: SparkSession, data: Data) -> DataFrame:
    """Return user accounts on active sites that were accessed from hosting provider IPs."""
    inputs = Inputs.of(spark, data)
    sites, hosting = inputs.sites_and_hosting()
    site_logs = sites.keep(inputs.logs()).withColumn(
        "user_id", user_id(F.col("referrer"))
    )
    user_ip_stats = (
        site_logs.filter("user_id IS NOT NULL")
        .groupBy("host_name", "user_id", "client_ip")
        .agg(
            F.count("*").alias("logs"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return (
        hosting.attach(user_ip_stats)
        .groupBy("host_name", "user_id")
        .agg(
            F.sum("logs").alias("n_requests"),
            F.expr("sum(logs) FILTER (WHERE is_vps) AS vps_requests"),
            F.count_if(has_client_ip()).alias("n_addresses"),
            F.count_if("is_vps").alias("vps_addresses"),
            F.expr("min(first_ts) FILTER (WHERE is_vps) AS first_vps_ts"),
            F.expr("max(last_ts) FILTER (WHERE is_vps) AS last_vps_ts"),
        )
        .filter("vps_addresses > 0")
    )


def vps_client_registry_merge(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    cuts: Sequence[datetime] = DEFAULT_LOG_CUTS,
) -> DataFrame:
    """Merge logs into the client registry in batches by ingestion time and return the registry."""
    inputs = Inputs.of(spark, data)
    registry = ClientRegistry(spark, output or new_folder(spark, "clients"))
    hosting = inputs.hosting()
    for logs, batch in arrival_batches(inputs.logs(), "ingested_at", cuts):
        registry.merge(logs, hosting, batch)
    return registry.read()
