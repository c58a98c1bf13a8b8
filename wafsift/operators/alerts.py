"""Batch findings into JSON alert payloads of bounded size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafsift.functions.predicates import has_timestamp, is_rule_hit
from wafsift.functions.time import floor_time
from wafsift.operators.behavior import WINDOW_KEY, WINDOW_MINUTES
from wafsift.operators.ordering import with_running_total

RECORDS_PER_PAYLOAD = 1000
TRAVERSAL_COLUMNS = ("log_id", "ts", "client_ip", "host_name", "url_path")

# Record fields supported across all alert kinds.
_RECORD_SCHEMA = """
    struct<log_id: bigint, timestamp: timestamp_ntz, client_ip: string, host_name: string,
           url_path: string, anomaly_score: double, user_id: string, vps_provider: string>"""
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
}


@dataclass(frozen=True)
class AlertKind:
    """An alert type: the label sent to receivers, its timestamp column and its key columns."""

    anomaly: str
    time: str
    identity: Sequence[str]

    def finding_id(self) -> Column:
        """Serialize a finding's key as a string ID that is unique across alert kinds."""
        return F.to_json(F.struct(F.lit(self.anomaly), *self.identity), _JSON_OPTIONS)


TRAVERSAL_ALERT = AlertKind("directory_traversal", "ts", ["log_id"])
RECON_ALERT = AlertKind("reconnaissance", "window_start", WINDOW_KEY)
VPS_ALERT = AlertKind("vps", "window_start", ["client_ip", "window_start"])


def pack_payloads(
    findings: DataFrame, kind: AlertKind, max_records: int = RECORDS_PER_PAYLOAD
) -> DataFrame:
    """Build one payload per five-minute `window_start` and chunk of up to `max_records` findings.

    `payload` is `{"anomaly": ..., "data": [records]}`, with records sorted by time and key. Each
    record contains all columns of its finding, including nulls, with `ts` renamed to `timestamp`
    and times in UTC at millisecond precision. `payload_id` is a hash of the payload, so identical
    payloads share an ID.
    """
    record = F.struct(
        *(
            F.col(name).alias("timestamp" if name == "ts" else name)
            for name in findings.columns
        )
    )
    windowed = findings.withColumn(
        "_window", floor_time(F.col(kind.time), WINDOW_MINUTES)
    )
    order_by = [kind.time, *kind.identity]
    numbered = with_running_total(windowed, ["_window"], order_by, F.lit(1), "_number")
    entry = F.struct("_number", record.alias("record"), kind.finding_id().alias("id"))
    chunk_no = F.expr(f"int((_number - 1) div {max_records}) AS chunk_no")
    chunks = numbered.groupBy("_window", chunk_no).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    body = F.struct(
        F.lit(kind.anomaly).alias("anomaly"), F.col("entries.record").alias("data")
    )
    log_ids = (
        "entries.record.log_id"
        if "log_id" in findings.columns
        else "array(bigint(NULL))"
    )
    payloads = chunks.select(
        F.col("_window").alias("window_start"),
        "chunk_no",
        F.expr("bigint(size(entries)) AS n_records"),
        F.expr(f"element_at({log_ids}, 1) AS first_log_id"),
        F.expr(f"element_at({log_ids}, -1) AS last_log_id"),
        F.to_json(body, _JSON_OPTIONS).alias("payload"),
        F.col("entries.id").alias("finding_ids"),
    )
    return payloads.selectExpr(
        "*", "sha2(payload, 256) AS payload_id", "date(window_start) AS log_date"
    )


def traversal_findings(logs: DataFrame) -> DataFrame:
    """Return the logs that have a timestamp and match a directory traversal signature."""
    return logs.filter(has_timestamp() & is_rule_hit()).select(*TRAVERSAL_COLUMNS)


def traversal_payloads(
    logs: DataFrame, max_records: int = RECORDS_PER_PAYLOAD
) -> DataFrame:
    """Build alert payloads for all `traversal_findings`."""
    return pack_payloads(traversal_findings(logs), TRAVERSAL_ALERT, max_records)


def alert_records(payloads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse payloads as a receiver would, into one row per finding plus `passthrough_cols`."""
    parsed = F.from_json("payload", f"anomaly string, data array<{_RECORD_SCHEMA}>")
    return (
        payloads.select(*passthrough_cols, parsed.alias("parsed"))
        .select(*passthrough_cols, "parsed.anomaly", F.inline("parsed.data"))
        .withColumnRenamed("timestamp", "ts")
    )


def traversal_records(payloads: DataFrame) -> DataFrame:
    """Parse traversal payloads into one row per finding, each with its `payload_id`."""
    records = alert_records(payloads, "payload_id")
    return records.select("log_id", "payload_id", "anomaly", *TRAVERSAL_COLUMNS[1:])
