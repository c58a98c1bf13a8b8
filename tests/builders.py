"""Test data builders. All addresses, sites, users and attacks are synthetic."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wafsift.sources.readers import flatten_logs
from wafsift.sources.schemas import LOG_FIELDS, SCHEMAS

NOON = datetime(2025, 6, 12, 12)
ATTACK_FIELDS = {
    "log_type": "WF",
    "attack_description": "DIRECTORY_TRAVERSAL_BEYOND_ROOT",
}


def minutes_after_noon(minutes: float = 0, **kwargs) -> datetime:
    return NOON + timedelta(minutes=minutes, **kwargs)


def make_log(
    log_id: int,
    ts: datetime | None = NOON,
    ingested_at: datetime | None = None,
    **fields,
):
    """Build a nested log record from flat column names."""
    defaults = {
        "client_ip": "10.0.0.1",
        "host_names": ["a.test"],
        "url_path": "/",
        "log_type": "TR",
    }
    record = {"log_id": log_id, "ts": ts, "ingested_at": ingested_at or ts or NOON}
    for column, value in {**defaults, **fields}.items():
        *parents, key = LOG_FIELDS[column].split(".")
        node = record
        for parent in parents:
            node = node.setdefault(parent, {})
        node[key] = value
    return record


def make_delivery(
    delivery_id: int, log_id: int, received_at: datetime, ts: datetime, path: str | None
):
    """Build a raw queue message with a valid JSON payload."""
    payload = {
        "@timestamp": ts.isoformat(),
        "url": {"path": path},
        "client": {"ip": "10.0.0.1"},
        "host": {"name": ["a.test", "b.test"]},
    }
    return delivery_id, log_id, received_at, json.dumps(payload)


def _to_arrow_table(rows, schema: str) -> pa.Table:
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts; `schema` is a DDL string or an input table name."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def make_logs_df(spark: SparkSession, records) -> DataFrame:
    return flatten_logs(make_df(spark, records, "waf_logs"))


def add_file(data_dir: Path, table: str, rows) -> None:
    """Atomically add a Parquet file to a table's directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / f".{uuid.uuid4().hex}"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else _to_arrow_table(rows, table), temp_file
    )
    temp_file.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def make_site_row_html(link: str, site_type: str = "MA", state: str = "1") -> str:
    return (
        f'<tr><td><i class="fa fa-circle blink"><span class="hidden">{state}</span></i></td><td>'
        f"""<button class="btn btn-default btn-xs" onclick="window.open('{link}')">"""
        f"{site_type}</button></td></tr>"
    )


def make_site_page(
    fetch_id: int,
    *domains: str,
    url: str = "p1",
    fetched_at=NOON,
    status: int | None = 200,
):
    """Build a fetched page record that lists `domains` as active member sites."""
    rows = "".join(make_site_row_html(f"https://{domain}") for domain in domains)
    return fetch_id, url, fetched_at, status, f"<table>{rows}</table>"


def make_decision_stump(
    tree_id: int, version: str, feature: int, value: float, low=(9, 1), high=(1, 9)
):
    """Build a single-split tree record; `low` and `high` are the (benign, attack) leaf counts."""
    benign, attack = ([a + b, a, b] for a, b in zip(low, high))
    return (
        tree_id,
        version,
        [feature, -1, -1],
        [value, 0, 0],
        [1, -1, -1],
        [2, -1, -1],
        benign,
        attack,
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
