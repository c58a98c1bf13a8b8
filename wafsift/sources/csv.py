"""Lossless reading and writing of CSV files with a header row.

Null is written as an empty field and the empty string as `""`. Quotes are escaped by doubling, per
RFC 4180, so backslashes stay literal. Whitespace, line breaks and microseconds are preserved.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_options() -> dict[str, str]:
    """Return reader options for CSV files written with `WRITE_OPTIONS`.

    Spark reads unquoted empty fields, and any string equal to `nullValue`, as null. A random
    `nullValue` limits this to the former, preserving `""` and all other strings. The default
    `charToEscapeQuoteEscaping` would drop NUL characters, which do occur in attack paths.
    """
    return {
        **WRITE_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
        "charToEscapeQuoteEscaping": '"',
    }


def write_csv(rows: DataFrame, path: str) -> None:
    """Write `rows` as CSV to a new directory at `path`, one file per partition."""
    rows.write.options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    return spark.read.schema(schema).options(**read_options()).csv(path)
