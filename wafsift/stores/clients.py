"""Persistent stores for clients and their visits."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafsift.detectors import CLIENT_COLUMNS, get_first_visits, enrich_clients
from wafsift.functions.predicates import has_client_ip, has_timestamp
from wafsift.functions.time import TIME_SLOT_COLUMN, floor_time, time_slot
from wafsift.functions.urls import user_id
from wafsift.operators.networks import HostingIndex
from wafsift.operators.ordering import earliest_log
from wafsift.operators.sites import ActiveSites
from wafsift.operators.upsert import upsert
from wafsift.sources.tables import Batch, Table

VISIT_WINDOW_MINUTES = 10

_CLIENT_KEY = ("client_ip", "client_hash")


def _merge_client_records(entries: DataFrame) -> DataFrame:
    """Merge records into one per client, taking the hosting provider from the latest activity."""
    return entries.groupBy(*_CLIENT_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_requests").alias("n_requests"),
        F.max("last_user").alias("last_user"),
        F.expr("max(struct(last_seen, vps_provider)).vps_provider AS vps_provider"),
    )


class ClientRegistry:
    """One row per client IP: first and last seen, request count, latest user and hosting provider."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = Table(spark, root, sort_column="client_hash")

    def merge(self, logs: DataFrame, hosting: HostingIndex, batch: Batch) -> None:
        """Upsert clients from a log batch exactly once. Batch boundaries do not affect the result."""
        valid_logs = logs.filter(has_timestamp() & has_client_ip()).withColumn(
            "user_id", user_id(F.col("referrer"))
        )
        clients = valid_logs.groupBy("client_ip").agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.count("*").alias("n_requests"),
            F.expr(
                "max(struct(ts, log_id, user_id)) FILTER (WHERE user_id IS NOT NULL) last_user"
            ),
        )
        updates = hosting.attach(clients).select(*clients.columns, "vps_provider")
        updates = updates.withColumn("client_hash", F.xxhash64("client_ip"))
        upsert(
            self._table,
            updates,
            _CLIENT_KEY,
            _merge_client_records,
            batch,
            locator="client_hash",
        )

    def read(self) -> DataFrame:
        """Read the registry. `last_user_id` comes from the client's latest log with a user ID."""
        return self._table.read().selectExpr(
            "client_ip",
            "first_seen",
            "last_seen",
            "n_requests",
            "last_user.user_id AS last_user_id",
            "vps_provider IS NOT NULL AS is_vps",
            "vps_provider",
        )


class VisitStore:
    """Each client's earliest log per ten-minute window, updated when an earlier one arrives late.

    Visits to inactive sites are stored too: they keep a later visit to an active site from being
    reported as the first.
    """

    _KEY = (TIME_SLOT_COLUMN, "window_start", "client_ip")

    def __init__(self, spark: SparkSession, root: str):
        self.table = Table(
            spark, root, day_column="log_date", sort_column=TIME_SLOT_COLUMN
        )

    def merge(self, logs: DataFrame, sites: ActiveSites, hosting: HostingIndex) -> None:
        """Upsert first visits from a log batch. Idempotent and independent of batch order."""
        window_start = floor_time(F.col("ts"), VISIT_WINDOW_MINUTES)
        windowed = logs.filter(has_timestamp()).withColumn("window_start", window_start)
        visits = enrich_clients(
            sites.mark(get_first_visits(windowed, ["window_start"])), hosting
        )
        updates = visits.selectExpr(
            "window_start",
            "log_id",
            *CLIENT_COLUMNS,
            "is_active",
            "date(ts) AS log_date",
        ).withColumn(TIME_SLOT_COLUMN, time_slot(F.col("window_start")))
        select_earliest = partial(earliest_log, keys=self._KEY)
        upsert(
            self.table, updates, self._KEY, select_earliest, locator=TIME_SLOT_COLUMN
        )

    def read(
        self,
        days: Collection[str] | None = None,
        folders: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the first visits that were made to an active site, optionally filtered by `days`.

        Pass `folders` instead of `days` to read specific table folders.
        """
        visits = (
            self.table.read(days)
            if folders is None
            else self.table.read_folders(folders)
        )
        return visits.filter("is_active").select(
            "window_start", "log_id", *CLIENT_COLUMNS
        )
