"""Streaming traversal and hosted-client detection, using lookups loaded at startup."""

from __future__ import annotations

from wafsift.detectors import VISIT_INPUT_COLUMNS, detect_traversal, enrich_clients
from wafsift.inputs import Inputs
from wafsift.operators.alerts import (
    TRAVERSAL_COLUMNS,
    traversal_payloads,
    traversal_records,
)
from wafsift.stores.clients import VisitStore
from wafsift.stores.outbox import Outbox
from wafsift.streaming.runner import StreamHandle, append_to_parquet, for_each_batch


def start_traversal_detection(
    inputs: Inputs, output: str, interval: str | None = None
) -> StreamHandle:
    """Append every log with its rule-based and forest predictions. The query is stateless."""
    return append_to_parquet(
        detect_traversal(inputs.log_stream(), inputs.forest()), output, interval
    )


def start_enrichment(
    inputs: Inputs, output: str, interval: str | None = None
) -> StreamHandle:
    """Append logs from active sites, enriched with network owner, hosting flag and user id."""
    sites, hosting = inputs.sites_and_hosting()
    enriched = enrich_clients(sites.keep(inputs.log_stream()), hosting)
    columns = [
        "log_id",
        "ts",
        "host_name",
        "client_ip",
        "asn",
        "org",
        "is_vps",
        "user_id",
    ]
    return append_to_parquet(enriched.select(*columns), output, interval)


def start_vps_detection(
    inputs: Inputs, output: str, interval: str | None = None
) -> StreamHandle:
    """Report each client of an active site once per ten minutes, using its earliest log."""
    store = VisitStore(inputs.spark, f"{output}/visits")
    sites, hosting = inputs.sites_and_hosting()
    query = for_each_batch(
        inputs.log_stream().select(*VISIT_INPUT_COLUMNS),
        output,
        lambda logs, _: store.merge(logs, sites, hosting),
        interval,
    )
    return StreamHandle([query], store.read)


def start_alerts(
    inputs: Inputs, output: str, interval: str | None = None
) -> StreamHandle:
    """Write each traversal finding to an `Outbox` payload exactly once, even across restarts."""
    outbox = Outbox(inputs.spark, output)
    query = for_each_batch(
        inputs.log_stream().select(*TRAVERSAL_COLUMNS),
        output,
        lambda logs, batch: outbox.add_batch(traversal_payloads(logs), batch),
        interval,
    )
    return StreamHandle([query], lambda: traversal_records(outbox.payloads()))
