"""Ingestion of raw documents into the typed log table, and field completeness metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafsift.functions.predicates import client_ip_or_null
from wafsift.inputs import Inputs
from wafsift.jobs.ingest import compact_table, ingest_to_findings
from wafsift.operators.documents import is_json_object, parse_deliveries
from wafsift.plans import DEFAULT_LOG_CUTS, Data
from wafsift.sources.schemas import LOG_FIELDS, NUMERIC_LOG_FIELDS
from wafsift.sources.workspace import new_folder, create_local_dataframe
from wafsift.stores.logs import LogStore, Quarantine

_FILE_COUNTS_SCHEMA = "log_date date, files_before bigint, files_after bigint"


def normalize_log_documents(spark: SparkSession, data: Data) -> DataFrame:
    """Extract deduplicated detector input columns from deliveries containing a JSON object."""
    parsed = parse_deliveries(Inputs.of(spark, data).table("log_deliveries"))
    columns = [
        "delivery_id",
        "log_id",
        "ts",
        "url_path",
        "country",
        "host_name",
        "client_ip",
    ]
    return parsed.filter(is_json_object()).select(*columns).distinct()


def log_quarantine(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Quarantine invalid deliveries and return them with their rejection reasons."""
    quarantine = Quarantine(spark, output or new_folder(spark, "quarantine"))
    quarantine.add(parse_deliveries(Inputs.of(spark, data).table("log_deliveries")))
    return quarantine.read()


def log_upsert(spark: SparkSession, data: Data, output: str | None = None) -> DataFrame:
    """Upsert new and corrected documents into the existing logs and return the log table."""
    inputs = Inputs.of(spark, data)
    store = LogStore(spark, output or new_folder(spark, "logs"))
    store.import_logs(inputs.logs())
    store.ingest(inputs.table("log_deliveries"))
    columns = [
        "log_id",
        "action",
        "delivery_id",
        "ts",
        "client_ip",
        "country",
        "url_path",
    ]
    return store.with_actions().select(*columns)


def ingest_to_findings_job(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    cuts: Sequence[datetime] = DEFAULT_LOG_CUTS,
) -> DataFrame:
    """Incrementally update all detectors' per-window findings from new and corrected documents."""
    output = output or new_folder(spark, "findings")
    return ingest_to_findings(Inputs.of(spark, data), output, cuts).rows


def log_compaction_job(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Ingest deliveries in daily batches, compact the log table and return per-day statistics."""
    deliveries = Inputs.of(spark, data).table("log_deliveries")
    store = LogStore(spark, output or new_folder(spark, "logs"))
    date_expr = "date(received_at)"
    days = deliveries.selectExpr(f"sort_array(collect_set({date_expr}))").first()[0]
    for batch_df in [deliveries.filter(f"{date_expr} = '{day}'") for day in days] or [
        deliveries
    ]:
        store.ingest(batch_df)
    logs, summary = compact_table(spark, store.table.root)
    before = summary["files_before"]
    after = summary["files_after"]
    file_counts = [(date.fromisoformat(day), before[day], after[day]) for day in after]
    return (
        logs.groupBy("log_date")
        .agg(
            F.count("*").alias("n_logs"),
            F.count_distinct(client_ip_or_null()).alias("n_clients"),
            F.count_distinct("url_path").alias("n_paths"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max("delivery_id").alias("last_delivery_id"),
        )
        .join(
            create_local_dataframe(spark, file_counts, _FILE_COUNTS_SCHEMA), "log_date"
        )
    )


def _is_empty(column: str) -> str:
    if column == "host_names":
        return "size(host_names) >= 0 AND coalesce(array_max(host_names), '') = ''"
    return (
        "false" if column == "ts" or column in NUMERIC_LOG_FIELDS else f"{column} = ''"
    )


def log_field_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Count null and empty values in each detector input field, by ingestion date."""
    # Exclude attack_description, which is expected to be missing for benign traffic.
    monitored_fields = {"ts": "ts", **LOG_FIELDS}
    del monitored_fields["attack_description"]
    field_stats_sql = ", ".join(
        f"""struct('{field}' AS field, count(*) AS n_logs, count(*) - count({column}) AS n_null,
                   count_if({_is_empty(column)}) AS n_empty)"""
        for column, field in monitored_fields.items()
    )
    by_date = (
        Inputs.of(spark, data)
        .logs()
        .groupBy(F.expr("date(ingested_at) AS ingest_date"))
    )
    return (
        by_date.agg(F.expr(f"array({field_stats_sql}) AS fields"))
        .select("ingest_date", F.inline("fields"))
        .selectExpr("*", "(n_logs - n_null - n_empty) / n_logs AS filled_share")
    )
