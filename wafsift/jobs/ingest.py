"""Jobs that ingest raw log documents into the typed log table and compact it."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from wafsift.inputs import InputError, Inputs
from wafsift.jobs import JobResult
from wafsift.operators.time_ranges import arrival_batches
from wafsift.sources.readers import read_table
from wafsift.sources.schemas import SCHEMAS
from wafsift.sources.tables import Table
from wafsift.stores.findings import FindingStore
from wafsift.stores.logs import LogStore


def ingest_files(
    spark: SparkSession, source: str, output: str, file_format: str = "json"
) -> JobResult:
    """Load raw log documents into the typed log table, and quarantine invalid ones.

    `source` contains log deliveries (JSON Lines by default). `output` is the root of a `LogStore`.
    The summary counts distinct deliveries; `replaced` is the number of accepted deliveries
    superseded by a later delivery of the same log in this input.
    """
    store = LogStore(spark, output)
    outcomes_df = store.ingest(
        read_table(spark, source, SCHEMAS["log_deliveries"], file_format)
    )
    n_accepted, n_distinct_logs, n_rejected = (
        outcomes_df.distinct()
        .selectExpr(
            "count_if(reason IS NULL)",
            "count(DISTINCT if(reason IS NULL, log_id, NULL))",
            "count(reason)",
        )
        .first()
    )
    summary = {
        "accepted": n_accepted,
        "replaced": n_accepted - n_distinct_logs,
        "rejected": n_rejected,
    }
    return JobResult(store.documents(), summary)


def ingest_to_findings(
    inputs: Inputs, output: str, cuts: Sequence[datetime] = ()
) -> JobResult:
    """Ingest raw documents and run all detectors, updating findings when logs are corrected.

    The log table is initialized from `waf_logs`, then `log_deliveries` is merged in batches split
    by `received_at` at the `cuts` boundaries. Batches may be replayed or arrive out of order.
    `output` is the root of a `FindingStore`.
    """
    store = FindingStore(inputs, output)
    store.import_logs(inputs.logs())
    for deliveries_df, _ in arrival_batches(
        inputs.table("log_deliveries"), "received_at", cuts
    ):
        store.ingest(deliveries_df)
    return JobResult(store.read(), {"rejected": store.logs.quarantine.read().count()})


def compact_table(
    spark: SparkSession, root: str, days: Collection[str] | None = None
) -> JobResult:
    """Compact a table's small files and drop superseded rows, skipping already compact partitions.

    No other job may write to the table concurrently. Old files are not deleted, since readers may
    still be using them; the summary lists the folders that can be removed once readers finish.
    """
    table = Table(spark, root)
    if not table.exists():
        raise InputError(f"no stored table at {root}")
    summary = {
        "files_before": table.file_counts(),
        "compacted_days": table.compact(days),
        "files_after": table.file_counts(),
        "unused_folders": table.unused_folders(),
    }
    return JobResult(table.read(), summary)
