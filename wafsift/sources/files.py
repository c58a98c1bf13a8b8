"""Helpers for working with small files through the Hadoop FileSystem API."""

from __future__ import annotations

import json
import uuid
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_mtime_and_size(spark: SparkSession, uri: str) -> tuple[int, int]:
    """Return the modification time and size in bytes for a URI from `DataFrame.inputFiles`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    status = fs.getFileStatus(hadoop_path)
    return status.getModificationTime(), status.getLen()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match the glob `pattern`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that this run created and no longer needs."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a temporary directory created by this run for deletion on application exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse the JSON document at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write a new JSON document. Raise `FileExistsError` if `path` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


class Journal:
    """Append-only log of JSON files versioned from 1; the latest holds the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._known = 0

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def __len__(self) -> int:
        """Count entries using exponential search to avoid listing a large directory."""
        latest_version, step = self._known, 1
        while step:
            if exists(self._spark, self._path(latest_version + step)):
                latest_version += step
                step *= 2
            else:
                step //= 2
        self._known = latest_version
        return latest_version

    def latest(self) -> Any | None:
        """Return the latest document, or None if the journal is empty."""
        version = len(self)
        return read_json(self._spark, self._path(version)) if version else None

    def append(self, document: Any, version: int | None = None) -> None:
        """Append a document at `version` (default: next), failing if that version exists."""
        write_json(self._spark, self._path(version or len(self) + 1), document)
