"""Persistent stores for site listings and daily summaries."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafsift.functions.predicates import has_timestamp
from wafsift.functions.sketches import distinct_estimate, distinct_sketch
from wafsift.operators.behavior import explode_hosts
from wafsift.operators.sites import parse_archive, site_domain
from wafsift.operators.time_ranges import filter_by_days
from wafsift.operators.upsert import upsert
from wafsift.sources.tables import Batch, Table

_LISTING_KEY = ("page_url", "kind", "link")

# Every fetch also produces a sentinel row of this kind for the page itself. It identifies the
# page's latest fetch, even if that fetch lists no sites.
_PAGE_KIND = "page"


def _merge_listings(listings: DataFrame) -> DataFrame:
    return listings.groupBy(*_LISTING_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_fetch").alias("last_fetch"),
        F.sum("n_fetches").alias("n_fetches"),
    )


class SiteRegistry:
    """Tracks every link ever listed as active on an admin page, and whether it is still listed."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = Table(spark, root)

    def merge(self, pages: DataFrame, batch: Batch) -> None:
        """Upsert a batch of fetched pages exactly once. Failed fetches do not deactivate links."""
        listings = parse_archive(pages).selectExpr(
            "page_url",
            f"inline(array_append(links, struct('{_PAGE_KIND}' AS kind, '' AS link)))",
            "fetched_at AS first_seen",
            "struct(fetched_at, fetch_id) AS last_fetch",
            "1L AS n_fetches",
        )
        upsert(
            self._table, _merge_listings(listings), _LISTING_KEY, _merge_listings, batch
        )

    def read(self) -> DataFrame:
        """Return one row per `kind` and `link`; `is_current` means a page's latest fetch lists it."""
        is_page = F.col("kind") == _PAGE_KIND
        pages = (
            self._table.read()
            .filter(is_page)
            .selectExpr("page_url", "last_fetch AS latest")
        )
        return (
            self._table.read()
            .filter(~is_page)
            .join(pages, "page_url")
            .groupBy("kind", "link")
            .agg(
                site_domain(F.col("kind"), F.col("link")).alias("domain"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_fetch.fetched_at").alias("last_seen"),
                F.sum("n_fetches").alias("n_fetches"),
                F.expr("any(last_fetch = latest) AS is_current"),
            )
        )


class SiteSummaries:
    """HLL sketches, at most 25 KB per site and day, for distinct counts over any date range."""

    # Output column -> the log column whose distinct values it counts.
    _COUNTED = {
        "n_clients": "client_ip",
        "distinct_urls": "url_path",
        "unique_user_agents": "user_agent",
    }

    # Above this cardinality, sketches of this size have a standard error of 0.8%.
    _EXACT_UP_TO = 1000

    def __init__(self, spark: SparkSession, root: str):
        self._table = Table(spark, root, day_column="log_date")

    def summarize(self, logs: DataFrame, days: Collection[str] | None = None) -> None:
        """Overwrite the summaries for the given `yyyy-MM-dd` days, or for all days."""
        sketches = [
            distinct_sketch(column, self._EXACT_UP_TO).alias(name)
            for name, column in self._COUNTED.items()
        ]
        filtered_logs = filter_by_days(logs, days).filter(has_timestamp())
        by_site_and_day = explode_hosts(filtered_logs).groupBy("host_name", "log_date")
        self._table.replace(
            by_site_and_day.agg(F.count("*").alias("n_requests"), *sketches), days
        )

    def rollup(self, days: Collection[str] | None = None) -> DataFrame:
        """Return estimates per site and `period`: each day, plus "all" for the days combined."""
        periods = self._table.read(days).selectExpr(
            "*", "explode(array(string(log_date), 'all')) AS period"
        )
        return periods.groupBy("host_name", "period").agg(
            F.sum("n_requests").alias("n_requests"),
            *(
                distinct_estimate(F.hll_union_agg(name)).alias(name)
                for name in self._COUNTED
            ),
        )
