"""Input table locations, and the lookups and models loaded from those tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wafsift.concurrency import run_concurrently
from wafsift.models.autoencoder import Autoencoder, load_autoencoder
from wafsift.models.forest import load_forest
from wafsift.models.trees import Forest
from wafsift.operators.networks import HostingIndex, NetworkIndex
from wafsift.operators.sites import ActiveSites
from wafsift.sources.readers import (
    flatten_logs,
    is_output_table,
    read_logs,
    read_table,
    stream_table,
)
from wafsift.sources.schemas import LOG_FIELDS, SCHEMAS


class InputError(ValueError):
    """An input table is missing or lacks a required column, or a setting is out of range."""


@dataclass(frozen=True)
class Inputs:
    """Provides access to a job's input tables.

    Each table is read from `<data_dir>/<name>.parquet` unless `locations` overrides its path.
    `stream_options` are passed to Spark's file source for streaming reads.
    """

    spark: SparkSession
    data_dir: str
    locations: Mapping[str, str] = field(default_factory=dict)
    stream_options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, data: str | Inputs) -> Inputs:
        """Create `Inputs` from a data directory, or return an existing instance unchanged."""
        return data if isinstance(data, Inputs) else cls(spark, data)

    def location(self, name: str) -> str:
        """Return the path of a table."""
        return (
            self.locations.get(name)
            or f"{str(self.data_dir).rstrip('/')}/{name}.parquet"
        )

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.location(name), SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream with its declared schema.

        Raises `InputError` if existing files lack a column, or if the table is managed by a
        wafsift job: its rows can be replaced, which a file stream would not detect.
        """
        location = self.location(name)
        if is_output_table(self.spark, location):
            raise InputError(
                f"{name} at {location} is revised in place and cannot be streamed"
            )
        if self.table(name).inputFiles():
            self.require(name)
        return stream_table(self.spark, location, SCHEMAS[name], **self.stream_options)

    def logs(self) -> DataFrame:
        """Read the firewall logs with a flattened schema."""
        return read_logs(self.spark, self.location("waf_logs"))

    def log_stream(self) -> DataFrame:
        """Stream the firewall logs with a flattened schema."""
        return flatten_logs(self.stream("waf_logs"))

    def sites(self) -> ActiveSites:
        """Build a lookup of the member sites listed as active in the current admin pages."""
        return ActiveSites(self.table("admin_pages"))

    def networks(self) -> NetworkIndex:
        """Build an index of IP range owners."""
        return NetworkIndex(self.table("asn_networks"))

    def hosting(self) -> HostingIndex:
        """Build an index of IP range owners that flags hosting providers."""
        return HostingIndex(self.table("asn_networks"), self.table("vps_providers"))

    def sites_and_hosting(self) -> tuple[ActiveSites, HostingIndex]:
        """Build both VPS detection lookups concurrently."""
        return tuple(run_concurrently(self.spark, self.sites, self.hosting))

    def forest(self) -> Forest:
        """Load the latest version of the traversal forest."""
        return load_forest(self.table("forest_trees"))

    def autoencoder(self) -> Autoencoder:
        """Load the latest version of the behaviour autoencoder."""
        return load_autoencoder(self.table("autoencoder_models"))

    def require(self, name: str, columns: Iterable[str] | None = None) -> None:
        """Raise `InputError` unless the table's files contain `columns` (default: all declared).

        Reading with a declared schema fills missing columns with nulls, which would look like a
        day with no findings. Specify log columns by their flattened names.
        """
        try:
            raw_df = read_table(self.spark, self.location(name), None)
            is_nested = name == "waf_logs" and "host_names" not in raw_df.columns
            required_columns = self.table(name).columns if columns is None else columns
            raw_df.select(
                [LOG_FIELDS.get(c, c) if is_nested else c for c in required_columns]
            )
        except AnalysisException as exc:
            reason = exc.getMessage().splitlines()[0]
            raise InputError(
                f"{name} at {self.location(name)} is unusable: {reason}"
            ) from exc
