"""Jobs that create deduplicated alerts from findings and deliver them to a webhook."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafsift.concurrency import run_concurrently
from wafsift.inputs import Inputs
from wafsift.jobs import JobResult
from wafsift.jobs.detection import DETECTORS, validate_detector_names
from wafsift.models.autoencoder import with_anomaly_flag
from wafsift.operators.alerts import (
    RECON_ALERT,
    TRAVERSAL_ALERT,
    VPS_ALERT,
    AlertKind,
    alert_records,
    traversal_findings,
)
from wafsift.operators.behavior import WINDOW_KEY
from wafsift.operators.time_ranges import arrival_batches, filter_by_days
from wafsift.sources.tables import Batch, UnreadFolderTracker
from wafsift.sources.webhook import Webhook
from wafsift.stores.clients import VisitStore
from wafsift.stores.outbox import MAX_CONNECTIONS, Outbox
from wafsift.stores.windows import WindowStore

# Processes a batch of logs and returns the current findings for the days it affected.
# Previously evaluated rows are skipped, since models and sites do not change during a run.
_Finder = Callable[[DataFrame, Batch], tuple[AlertKind, DataFrame]]


def _make_traversal_finder(inputs: Inputs, output: str) -> _Finder:
    return lambda logs_df, batch: (TRAVERSAL_ALERT, traversal_findings(logs_df))


def _make_recon_finder(inputs: Inputs, output: str) -> _Finder:
    window_store = WindowStore(inputs.spark, f"{output}/recon")
    sites = inputs.sites()
    model = inputs.autoencoder()
    folder_tracker = UnreadFolderTracker(window_store.table)

    def process_batch(logs_df: DataFrame, batch: Batch) -> tuple[AlertKind, DataFrame]:
        days = []
        if window_store.table.has_applied(batch):
            # An interrupted run already committed this merge, so it writes no new folders.
            # Get the affected days from the logs instead.
            days = logs_df.select(F.expr("collect_set(string(log_date))")).first()[0]
        window_store.merge(logs_df, batch)
        unscored_df = sites.keep(window_store.read(folders=folder_tracker.take(days)))
        flagged_df = with_anomaly_flag(unscored_df, model).filter("is_anomaly")
        return RECON_ALERT, flagged_df.select(*WINDOW_KEY, "anomaly_score")

    return process_batch


def _make_vps_finder(inputs: Inputs, output: str) -> _Finder:
    visit_store = VisitStore(inputs.spark, f"{output}/visits")
    sites, hosting = inputs.sites_and_hosting()
    folder_tracker = UnreadFolderTracker(visit_store.table)

    def process_batch(logs_df: DataFrame, batch: Batch) -> tuple[AlertKind, DataFrame]:
        visit_store.merge(logs_df, sites, hosting)
        return VPS_ALERT, visit_store.read(folders=folder_tracker.take()).filter(
            "is_vps"
        ).drop("is_vps")

    return process_batch


_FINDERS = {
    "traversal": _make_traversal_finder,
    "recon": _make_recon_finder,
    "vps": _make_vps_finder,
}


def queue_alerts(
    inputs: Inputs,
    output: str,
    cuts: Sequence[datetime],
    detectors: Sequence[str] = tuple(DETECTORS),
) -> JobResult:
    """Run detectors on logs batched by ingestion time, and queue new findings in an outbox.

    `cuts` are ascending batch boundaries: each batch holds the logs ingested between the previous
    boundary and its own. Completed batches are skipped, so later runs should pass the same
    boundaries followed by new ones. Alerts are never duplicated, updated or retracted.
    Returns the alert records of all stored payloads.
    """
    validate_detector_names(detectors)
    spark = inputs.spark
    outbox = Outbox(inputs.spark, output)
    finders = run_concurrently(
        spark, *(partial(_FINDERS[d], inputs, output) for d in set(detectors))
    )
    *batches, _ = arrival_batches(inputs.logs(), "ingested_at", cuts)
    for logs_df, batch in batches:
        if not outbox.has_applied(batch):
            tasks = (partial(finder, logs_df, batch) for finder in finders)
            outbox.add_findings(run_concurrently(spark, *tasks), batch)
    alerts_df = alert_records(
        outbox.payloads(), "payload_id", "window_start", "batch_no"
    )
    return JobResult(alerts_df, {"undelivered": outbox.pending().count()})


def send_traversal_alerts(
    inputs: Inputs,
    output: str,
    webhook: Webhook,
    days: Collection[str] | None = None,
    connections: int = MAX_CONNECTIONS,
) -> JobResult:
    """Queue traversal findings in an outbox and deliver all pending payloads.

    Returns the delivery receipts. A rerun sends only new findings and previously rejected payloads.
    """
    findings_df = traversal_findings(filter_by_days(inputs.logs(), days))
    Outbox(inputs.spark, output).add_findings([(TRAVERSAL_ALERT, findings_df)])
    return deliver_pending_alerts(inputs.spark, output, webhook, connections)


def deliver_pending_alerts(
    spark: SparkSession,
    output: str,
    webhook: Webhook,
    connections: int = MAX_CONNECTIONS,
) -> JobResult:
    """Deliver the pending payloads in an outbox, such as the one written by the alert stream."""
    outbox = Outbox(spark, output)
    outbox.deliver(webhook, connections)
    return JobResult(outbox.receipts(), {"undelivered": outbox.pending().count()})
