"""Current and historical active status of customer sites, derived from the admin pages."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafsift.concurrency import ensure_min_partitions
from wafsift.functions.time import MICROSECOND, timestamp_literal
from wafsift.operators.admin_markup import MEMBER_AREA, extract_active_links
from wafsift.operators.intervals import IntervalIndex
from wafsift.operators.lookup import Lookup
from wafsift.operators.ordering import last_per_key, with_next_value, with_running_total
from wafsift.sources.workspace import materialize_with_metrics

_SUCCESS_CONDITION = "status_code = 200"


def _extract_page_links(pages: pa.Array) -> pa.Array:
    link_type = pa.struct([("kind", pa.string()), ("link", pa.string())])
    return pa.array(
        [extract_active_links(page.as_py()) for page in pages], pa.list_(link_type)
    )


def site_domain(kind: Column, link: Column) -> Column:
    """Convert a site link to the host name used in the logs.

    Strips only `https://` from member links, and either scheme plus a trailing `/console` from
    CRM links.
    """
    crm_domain = F.regexp_replace(
        F.regexp_replace(link, "https?://", ""), r"/+console\z", ""
    )
    return F.when(kind == MEMBER_AREA, F.replace(link, F.lit("https://"))).otherwise(
        crm_domain
    )


def parse_downloads(pages: DataFrame) -> DataFrame:
    """Return successful downloads, each with the `links` (kind, link) of its active sites."""
    links_udf = F.arrow_udf(
        _extract_page_links, "array<struct<kind: string, link: string>>"
    )
    return pages.filter(_SUCCESS_CONDITION).select(
        "fetch_id",
        "page_url",
        "fetched_at",
        links_udf(F.make_valid_utf8("html")).alias("links"),
    )


def parse_archive(pages: DataFrame) -> DataFrame:
    """Run `parse_downloads` on a large set of pages, with enough partitions to use all cores."""
    return parse_downloads(ensure_min_partitions(pages))


def active_site_links(pages: DataFrame) -> DataFrame:
    """Return each distinct (`kind`, `link`) that any page lists as active, with its `domain`."""
    links = (
        parse_downloads(pages)
        .select(F.inline_outer("links"))
        .filter("link IS NOT NULL")
    )
    return links.distinct().withColumn(
        "domain", site_domain(F.col("kind"), F.col("link"))
    )


class ActiveSites:
    """Lookup of the active member site domains that the detectors monitor."""

    def __init__(self, pages: DataFrame):
        links = active_site_links(pages).filter(F.col("kind") == MEMBER_AREA)
        by_domain = links.groupBy(F.col("domain").alias("host_name"))
        self._domains = Lookup(by_domain.agg(F.count("*").alias("n_links")))

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter to rows with an active `host_name`. Multiple links do not duplicate rows."""
        return self._domains.join(df, ["host_name"], "left_semi")

    def mark(self, df: DataFrame) -> DataFrame:
        """Add an `is_active` flag that is true for the rows `keep` would return."""
        joined = self._domains.join(df, ["host_name"], "left")
        return joined.select(*df.columns, F.isnotnull("n_links").alias("is_active"))

    def with_link_counts(self, df: DataFrame) -> DataFrame:
        """Filter like `keep` and add `n_links`, the number of distinct links to the row's site."""
        return self._domains.join(df, ["host_name"])


def _activity_periods(downloads: DataFrame) -> DataFrame:
    """Return the intervals in which any page listed each `host_name`; `end` is null if ongoing.

    Each listing contributes +1 when its page is downloaded and -1 at that page's next download.
    Unchanged listings cancel out, leaving only the times at which a site's listing count changed.
    """
    snapshots = with_next_value(downloads, ["page_url"], "fetched_at", "until")
    deltas = (
        snapshots.select("fetched_at", "until", F.inline("links"))
        .filter(F.col("kind") == MEMBER_AREA)
        .select(
            site_domain(F.col("kind"), F.col("link")).alias("host_name"),
            F.expr("stack(2, fetched_at, 1, until, -1) AS (start, step)"),
        )
        .filter("start IS NOT NULL")
        .groupBy("host_name", "start")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    listing_counts = with_running_total(
        deltas, ["host_name"], ["start"], F.col("step"), "listings"
    )
    periods = with_next_value(listing_counts, ["host_name"], "start", "end")
    return periods.filter("listings > 0").select("host_name", "start", "end")


def with_past_activity(logs: DataFrame, archive: DataFrame) -> DataFrame:
    """Add `was_active`: whether the log's site was an active member site at the log's `ts`.

    Each successful download of a page is valid until the next one.
    """
    downloads, metrics = materialize_with_metrics(
        last_per_key(parse_archive(archive), ["page_url", "fetched_at"], ["fetch_id"]),
        last=F.max("fetched_at"),
    )
    if metrics["last"] is None:
        return logs.withColumn("was_active", F.lit(False))
    # Status cannot change after the last download, so clamp later log timestamps to that time.
    last_fetched_at = timestamp_literal(metrics["last"])
    periods = _activity_periods(downloads).withColumn(
        "end", F.coalesce("end", last_fetched_at + MICROSECOND)
    )
    lookup_ts = F.when(F.col("ts") > last_fetched_at, last_fetched_at).otherwise(
        F.col("ts")
    )
    joined = IntervalIndex(periods, ["host_name"]).join(logs, lookup_ts, "left")
    return joined.select(*logs.columns, F.isnotnull("start").alias("was_active"))
