"""Current and historical site status, and per-site traffic metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafsift.functions.predicates import has_timestamp, is_rule_hit, client_ip_or_null
from wafsift.inputs import Inputs
from wafsift.operators.admin_markup import CRM, MEMBER_AREA
from wafsift.operators.behavior import explode_hosts
from wafsift.operators.sites import active_site_links, with_past_activity
from wafsift.operators.time_ranges import arrival_batches
from wafsift.plans import DEFAULT_DOWNLOAD_CUTS, Data
from wafsift.sources.workspace import new_folder
from wafsift.stores.sites import SiteRegistry, SiteSummaries


def _active_links(inputs: Inputs, kind: str) -> DataFrame:
    return (
        active_site_links(inputs.table("admin_pages"))
        .filter(F.col("kind") == kind)
        .drop("kind")
    )


def active_ma_sites(spark: SparkSession, data: Data) -> DataFrame:
    """Return the links and domains of active member sites."""
    return _active_links(Inputs.of(spark, data), MEMBER_AREA)


def active_crm_sites(spark: SparkSession, data: Data) -> DataFrame:
    """Return the links and domains of active CRM consoles."""
    return _active_links(Inputs.of(spark, data), CRM)


def active_sites_as_of(spark: SparkSession, data: Data) -> DataFrame:
    """Flag whether each timestamped log's site was active at request time."""
    inputs = Inputs.of(spark, data)
    logs = inputs.logs().filter(has_timestamp()).select("log_id", "ts", "host_name")
    return with_past_activity(logs, inputs.table("admin_page_history"))


def host_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Report traffic per host, including filtered-out hosts and active sites with no logs."""
    inputs = Inputs.of(spark, data)
    traffic = (
        explode_hosts(inputs.logs())
        .groupBy("host_name")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct(client_ip_or_null()).alias("n_clients"),
            F.count_if(is_rule_hit()).alias("rule_hits"),
            F.max("ts").alias("last_seen"),
        )
    )
    active_sites = (
        active_site_links(inputs.table("admin_pages"))
        .groupBy(F.col("domain").alias("host_name"))
        .agg(F.max_by("kind", F.col("kind") == MEMBER_AREA).alias("site_kind"))
    )
    return active_sites.join(traffic, "host_name", "full").fillna(
        {"site_kind": "none", "n_requests": 0, "n_clients": 0, "rule_hits": 0}
    )


def site_registry_merge(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    cuts: Sequence[datetime] = DEFAULT_DOWNLOAD_CUTS,
) -> DataFrame:
    """Merge the admin page history into the site registry in batches and return the registry."""
    registry = SiteRegistry(spark, output or new_folder(spark, "sites"))
    page_history = Inputs.of(spark, data).table("admin_page_history")
    for pages, batch_id in arrival_batches(page_history, "fetched_at", cuts):
        registry.merge(pages, batch_id)
    return registry.read()


def site_distinct_rollup_approx(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Estimate daily and overall distinct clients, paths and user agents per site from sketches."""
    summaries = SiteSummaries(spark, output or new_folder(spark, "site-summaries"))
    summaries.summarize(Inputs.of(spark, data).logs())
    return summaries.rollup()
