"""The typed log table, partitioned by day, and its quarantine table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafsift.concurrency import run_concurrently
from wafsift.functions.time import TIME_SLOT_COLUMN, time_slot
from wafsift.operators.documents import parse_deliveries
from wafsift.operators.ordering import last_per_key
from wafsift.operators.upsert import insert_missing, upsert
from wafsift.sources.schemas import LOG_FIELDS
from wafsift.sources.tables import Table
from wafsift.sources.workspace import materialize

_LOG_COLUMNS = ("log_id", "log_date", "ts", "ingested_at", "host_name", *LOG_FIELDS)
_QUARANTINE_COLUMNS = ("delivery_id", "log_id", "received_at", "reason", "body")


class Quarantine:
    """Rejected deliveries with their rejection reason, deduplicated across redeliveries."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = Table(spark, root, day_column="received_date")

    def add(self, parsed: DataFrame) -> None:
        """Store the rows rejected by `parse_deliveries`."""
        rejected = (
            parsed.filter("reason IS NOT NULL").select(*_QUARANTINE_COLUMNS).distinct()
        )
        rejected_with_date = rejected.selectExpr(
            "*", "date(received_at) AS received_date"
        )
        insert_missing(self._table, rejected_with_date, ["delivery_id"])

    def read(self) -> DataFrame:
        """Read all rejected deliveries."""
        return self._table.read().select(*_QUARANTINE_COLUMNS)


def _select_latest_version(versions: DataFrame) -> DataFrame:
    """Return the latest version of each log. Deliveries take precedence over imported logs."""
    value_columns = [
        name for name in versions.columns if name not in ("log_id", "was_imported")
    ]
    ordering_key = F.struct(F.isnotnull("delivery_id"), "ingested_at", "delivery_id")
    return (
        versions.groupBy("log_id")
        .agg(
            F.max_by(F.struct(*value_columns), ordering_key).alias("log"),
            F.expr("any(was_imported) AS was_imported"),
        )
        .select("log_id", "log.*", "was_imported")
    )


class LogStore:
    """One row per log in `<root>/logs` for the detectors, with rejects in `<root>/quarantine`.

    Besides the flat log columns, a row has its source `delivery_id`, if any, and `was_imported`.
    Conflict resolution depends only on the versions of a log themselves, so ingestion is
    idempotent and independent of delivery order and batch boundaries.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = Table(
            spark, f"{root}/logs", day_column="log_date", sort_column=TIME_SLOT_COLUMN
        )
        self.quarantine = Quarantine(spark, f"{root}/quarantine")

    def import_logs(self, logs: DataFrame) -> None:
        """Import flat logs that did not come through the queue, such as an existing archive."""
        self._merge(
            logs.selectExpr(
                *_LOG_COLUMNS, "bigint(NULL) AS delivery_id", "true AS was_imported"
            )
        )

    def ingest(
        self,
        deliveries: DataFrame,
        before_write: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Quarantine invalid deliveries and upsert the rest by `log_id`.

        `before_write` receives the incoming logs and their stored versions before any log changes.
        Returns each delivery's IDs and its rejection `reason`, which is null if it was accepted.
        """
        rejected_body = F.expr("if(reason IS NULL, NULL, body)")
        parsed = materialize(
            parse_deliveries(deliveries).withColumn("body", rejected_body)
        )
        accepted = (
            parsed.filter("reason IS NULL")
            .withColumnRenamed("received_at", "ingested_at")
            .selectExpr(*_LOG_COLUMNS, "delivery_id", "false AS was_imported")
        )
        latest = last_per_key(accepted, ["log_id"], ["ingested_at", "delivery_id"])
        run_concurrently(
            parsed.sparkSession,
            lambda: self.quarantine.add(parsed),
            lambda: self._merge(latest, before_write),
        )
        return parsed.select("delivery_id", "log_id", "reason")

    def _merge(
        self,
        versions: DataFrame,
        before_write: Callable[[DataFrame], None] | None = None,
    ) -> None:
        updates = versions.withColumn(TIME_SLOT_COLUMN, time_slot(F.col("ts")))
        upsert(
            self.table,
            updates,
            ["log_id"],
            _select_latest_version,
            keys_change_day=True,
            locator="log_id",
            before_write=before_write,
        )

    def documents(self) -> DataFrame:
        """Read the stored logs with their delivery ID, first host name and document fields."""
        fields = ("host_name" if name == "host_names" else name for name in LOG_FIELDS)
        return self.table.read().select(
            "log_id", "delivery_id", "log_date", "ts", *fields
        )

    def with_actions(self) -> DataFrame:
        """Read the stored logs with `action`: "kept", "updated" or "inserted" since the import."""
        return self.table.read().selectExpr(
            "*",
            """CASE WHEN delivery_id IS NULL THEN 'kept'
                    WHEN was_imported THEN 'updated' ELSE 'inserted' END AS action""",
        )
