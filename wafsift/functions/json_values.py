"""Strictly typed field extraction from JSON documents with varying schemas.

Spark's JSON readers coerce types: the number 7 becomes the string "7", and a type mismatch in one
field can null out other fields. This module parses each document once into a VARIANT and extracts
a field only if it has the JSON type that its column expects.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wafsift.functions.time import from_epoch, timestamp_literal

_ISO_TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9](?:[.,][0-9]+)?)"
    r"(?:Z|([+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?))?\z"
)
_FIRST_MILLISECOND, _LAST_MILLISECOND = (
    (bound - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
    for bound in (datetime.min, datetime.max)
)


def parse_json_document(text: Column) -> Column:
    """Parse `text` for the accessors below, returning null unless it is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    input is wrapped in the array `[text, checksum of text]`, where trailing content either makes
    the array invalid or shifts the checksum out of position.
    """
    checksum = F.xxhash64(text)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    validated = F.filter(
        F.array(parsed),
        lambda pair: F.try_variant_get(pair, "$[1]", "bigint") == checksum,
    )
    return F.get(validated, 0)


def _get_variant_field(document: Column, path: str, data_type: str) -> Column:
    return F.try_variant_get(document, f"$[0].{path}" if path else "$[0]", data_type)


def json_type(document: Column, path: str = "") -> Column:
    """Return the type at a dotted path (e.g. OBJECT, ARRAY, STRING, VOID), or null if absent."""
    return F.substring_index(
        F.schema_of_variant(_get_variant_field(document, path, "variant")), "<", 1
    )


def json_string(document: Column, path: str) -> Column:
    """Extract the string at a dotted path, or null for any other type.

    Reading the value as binary enforces the type, since only JSON strings can be cast to binary.
    """
    return _get_variant_field(document, path, "binary").cast("string")


def json_string_array(document: Column, path: str) -> Column:
    """Extract the array at a dotted path, replacing non-string elements with null."""
    return _get_variant_field(document, path, "array<binary>").cast("array<string>")


def json_integer(document: Column, path: str, data_type: str = "bigint") -> Column:
    """Extract the value at a dotted path if it is an integer that fits `data_type`, else null."""
    return F.when(
        json_type(document, path) == "BIGINT",
        _get_variant_field(document, path, data_type),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with at least second precision to UTC; otherwise return null."""
    local_ts = F.translate(
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1), ",", "."
    ).try_cast("timestamp_ntz")
    offset_text = F.replace(
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2), F.lit(":")
    )
    hours_and_minutes = F.regexp_replace(
        F.rpad(offset_text, 5, "0"), "0?([0-9]{2})([0-9]{2})$", "$1:$2"
    )
    offset = hours_and_minutes.try_cast("interval hour to minute")
    return F.when(text.endswith("Z"), local_ts).otherwise(local_ts - offset)


def epoch_millis_to_timestamp(milliseconds: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    in_range = milliseconds.between(_FIRST_MILLISECOND, _LAST_MILLISECOND)
    return F.when(in_range, from_epoch(milliseconds, "MILLISECOND"))


def valid_timestamp_or_null(ts: Column) -> Column:
    """Return `ts` if it is within the years 1 to 9999, else null."""
    return F.when(
        ts.between(timestamp_literal(datetime.min), timestamp_literal(datetime.max)), ts
    )
