"""Parse raw JSON log documents into typed, validated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafsift.concurrency import ensure_min_partitions
from wafsift.functions.json_values import (
    epoch_millis_to_timestamp,
    parse_iso_timestamp,
    json_integer,
    json_string,
    json_string_array,
    json_type,
    parse_json_document,
    valid_timestamp_or_null,
)
from wafsift.session import DUPLICATE_JSON_KEYS
from wafsift.sources.schemas import LOG_FIELDS, NUMERIC_LOG_FIELDS

_TIMESTAMP = "@timestamp"


def _optimizer_barrier(value: Column) -> Column:
    """Wrap `value` in a generator so Catalyst does not inline it into each downstream filter."""
    return F.explode(F.array(value))


def _extract_url_path(document: Column) -> Column:
    """Extract `url.path`, or `url` if it is a string. An object without `path` yields ""."""
    is_object = json_type(document, "url") == "OBJECT"
    is_path_missing = is_object & F.isnull(json_type(document, "url.path"))
    return F.coalesce(
        json_string(document, "url.path"),
        json_string(document, "url"),
        F.when(is_path_missing, ""),
    )


def _extract_host_names(document: Column) -> Column:
    """Extract `host.name` as an array, accepting either a list or a single string."""
    name = json_string(document, "host.name")
    return F.coalesce(
        json_string_array(document, "host.name"),
        F.when(F.isnotnull(name), F.array(name)),
    )


def _extract_field(document: Column, column: str) -> Column:
    if column == "url_path":
        return _extract_url_path(document)
    if column == "host_names":
        return _extract_host_names(document)
    if column in NUMERIC_LOG_FIELDS:
        return json_integer(document, LOG_FIELDS[column], NUMERIC_LOG_FIELDS[column])
    return json_string(document, LOG_FIELDS[column])


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse each `body` into flat log columns, with a rejection `reason` for invalid records.

    The reasons, in evaluation order, are `empty_body`, `bad_json`, `not_object`, `no_timestamp`
    and `bad_timestamp`. An invalid value in any other field only sets that field to null.

    Parsing fails with `bad_json` on nesting deeper than 1,000 levels, numbers over 1,000 digits
    and keys over 50,000 characters. Duplicate keys require `DUPLICATE_JSON_KEYS`, which the
    library's sessions enable. It is enabled here for other sessions unless explicitly configured.
    """
    conf = deliveries.sparkSession.conf
    conf.set(DUPLICATE_JSON_KEYS, conf.get(DUPLICATE_JSON_KEYS, "true"))
    body, document = F.col("body"), F.col("_document")
    ts = F.coalesce(
        parse_iso_timestamp(F.col("_iso")),
        epoch_millis_to_timestamp(json_integer(document, _TIMESTAMP)),
    )
    reason = (
        F.when(F.isnotnull("ts"), None)
        .when(F.isnull(body) | body.rlike(r"^[ \t\r\n]*\z"), "empty_body")
        .when(F.isnull(document), "bad_json")
        .when(json_type(document) != "OBJECT", "not_object")
        .when(
            F.coalesce(json_type(document, _TIMESTAMP), F.lit("VOID")) == "VOID",
            "no_timestamp",
        )
        .otherwise("bad_timestamp")
    )
    return (
        ensure_min_partitions(deliveries)
        .withColumn("_document", _optimizer_barrier(parse_json_document(body)))
        .withColumn("_iso", json_string(document, _TIMESTAMP))
        .withColumn("ts", _optimizer_barrier(ts))
        .withColumn("ts", valid_timestamp_or_null(F.col("ts")))
        .withColumns(
            {column: _extract_field(document, column) for column in LOG_FIELDS}
        )
        .select(
            *deliveries.columns,
            reason.alias("reason"),
            F.expr("date(ts) AS log_date"),
            "ts",
            F.expr("get(host_names, 0) AS host_name"),
            *LOG_FIELDS,
        )
    )


def is_json_object() -> Column:
    """Match `parse_deliveries` rows whose body is a JSON object, even without a valid timestamp."""
    return F.expr(
        "coalesce(reason, '') NOT IN ('empty_body', 'bad_json', 'not_object')"
    )
