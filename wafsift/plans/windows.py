"""Behaviour windows: exact and approximate metrics, sampling, scaling and incremental updates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafsift.functions.time import timestamp_literal
from wafsift.inputs import Inputs
from wafsift.models.scaling import Scaling
from wafsift.operators import behavior
from wafsift.operators.behavior import METRICS, WINDOW_KEY
from wafsift.operators.sampling import draw_sample
from wafsift.operators.time_ranges import RECON_TRAINING, arrival_batches
from wafsift.plans import DEFAULT_AS_OF, DEFAULT_LOG_CUTS, Data
from wafsift.sources.workspace import materialize, new_folder
from wafsift.stores.windows import WindowStore


def behavior_windows(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the nine behaviour metrics per client, site and five-minute window."""
    return behavior.behavior_windows(Inputs.of(spark, data).logs())


def behavior_windows_approx(spark: SparkSession, data: Data) -> DataFrame:
    """Compute behaviour windows with approximate distinct counts in a single shuffle."""
    return behavior.behavior_windows(Inputs.of(spark, data).logs(), exact=False)


def active_site_windows(spark: SparkSession, data: Data) -> DataFrame:
    """Compute behaviour windows for active member sites, with each site's link count."""
    inputs = Inputs.of(spark, data)
    sites = inputs.sites()
    return sites.with_link_counts(behavior.behavior_windows(inputs.logs(), sites))


def network_behavior_windows(spark: SparkSession, data: Data) -> DataFrame:
    """Compute behaviour windows per ASN to expose scans distributed across many IP addresses."""
    inputs = Inputs.of(spark, data)
    windows = behavior.behavior_windows(
        inputs.networks().attach(inputs.logs()),
        actor="asn",
        also=[F.count_distinct("client_ip").alias("n_clients")],
    )
    return windows.select("asn", "host_name", "window_start", "n_clients", *METRICS)


def window_tuning_sample(spark: SparkSession, data: Data) -> DataFrame:
    """Identify the active-site windows in the deterministic 10% sample used for tuning."""
    inputs = Inputs.of(spark, data)
    windows = behavior.behavior_windows(inputs.logs(), inputs.sites()).select(
        *WINDOW_KEY
    )
    return draw_sample(windows, WINDOW_KEY).drop("fold")


def window_min_max_scaling(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Fit a min-max scaler on the training day, save it and apply it to all active-site windows."""
    inputs = Inputs.of(spark, data)
    windows = materialize(behavior.behavior_windows(inputs.logs(), inputs.sites()))
    is_training_day = F.col("window_start").between(
        *RECON_TRAINING.bounds(timestamp_literal(as_of))
    )
    fitted_scaler = Scaling.fit(windows.filter(is_training_day), METRICS)
    if fitted_scaler is None:
        windows = windows.limit(0)
        scaler = Scaling.identity(METRICS)
    else:
        scaler_path = output or new_folder(spark, "scaling")
        fitted_scaler.save(spark, scaler_path)
        scaler = Scaling.load(spark, scaler_path)
    return windows.withColumns(scaler.columns()).drop(*METRICS)


def behavior_windows_incremental(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    cuts: Sequence[datetime] = DEFAULT_LOG_CUTS,
) -> DataFrame:
    """Merge logs into the window table, batched by ingestion time, and return the table."""
    store = WindowStore(spark, output or new_folder(spark, "windows"))
    for logs, batch_id in arrival_batches(
        Inputs.of(spark, data).logs(), "ingested_at", cuts
    ):
        store.merge(logs, batch_id)
    return store.read()
