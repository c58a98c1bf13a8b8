"""Traversal, reconnaissance and VPS detectors that turn logs from any time range into findings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.functions.predicates import has_client_ip, is_rule_hit
from wafsift.functions.time import floor_time
from wafsift.functions.urls import user_id
from wafsift.models.autoencoder import Autoencoder, with_anomaly_score
from wafsift.models.forest_scoring import with_forest_scores
from wafsift.models.trees import Forest
from wafsift.operators.behavior import WINDOW_MINUTES, behavior_windows
from wafsift.operators.intervals import Timeline
from wafsift.operators.lookup import Lookup
from wafsift.operators.networks import HostingIndex
from wafsift.operators.ordering import earliest_log
from wafsift.operators.percentiles import flag_top_scores
from wafsift.operators.runs import run_ranges
from wafsift.operators.sites import ActiveSites
from wafsift.operators.time_ranges import VPS_DETECTION
from wafsift.operators.training_set import with_url_features

# Input columns for VPS detection, and its per-client output columns.
VISIT_INPUT_COLUMNS = ("client_ip", "log_id", "ts", "host_name", "referrer")
CLIENT_COLUMNS = ("ts", "host_name", "client_ip", "user_id", "is_vps", "vps_provider")


def with_traversal_verdicts(logs: DataFrame, forest: Forest) -> DataFrame:
    """Add the rule-based `dir_trav_prediction` and the independent `forest_prediction`."""
    return with_forest_scores(with_url_features(logs), forest).select(
        *logs.columns,
        is_rule_hit().cast("int").alias("dir_trav_prediction"),
        F.col("prediction").alias("forest_prediction"),
    )


def detect_traversal(logs: DataFrame, forest: Forest) -> DataFrame:
    """Return every log with both traversal predictions.

    No shuffle is required, so `logs` may be a streaming DataFrame.
    """
    return with_traversal_verdicts(logs, forest).select(
        "log_id",
        "ts",
        floor_time(F.col("ts"), WINDOW_MINUTES).alias("window_start"),
        "url_path",
        "country",
        "host_name",
        "client_ip",
        "dir_trav_prediction",
        "forest_prediction",
    )


def detect_recon(
    logs: DataFrame, sites: ActiveSites, model: Autoencoder, per: Sequence[str] = ()
) -> DataFrame:
    """Score the behaviour windows of active sites and flag the top 1%.

    The percentile is computed over all windows, or within each group of the `per` columns.
    """
    return flag_top_scores(
        with_anomaly_score(behavior_windows(logs, sites), model), per
    )


def get_first_visits(logs: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each client's earliest log, overall or within each group of the `per` columns."""
    visits = logs.filter(has_client_ip()).select(*per, *VISIT_INPUT_COLUMNS)
    return earliest_log(visits, [*per, "client_ip"])


def enrich_clients(visits: DataFrame, hosting_index: HostingIndex) -> DataFrame:
    """Add the `user_id` from the referrer, plus the client IP's owner and hosting details."""
    return hosting_index.attach(
        visits.withColumn("user_id", user_id(F.col("referrer")))
    )


def detect_vps(
    logs: DataFrame, sites: ActiveSites, hosting_index: HostingIndex
) -> DataFrame:
    """Return one row per client whose first log is on an active site, with user ID and VPS flag.

    Logs are deduplicated before the site filter, so a client first seen on an inactive site is
    excluded.
    """
    return enrich_clients(sites.keep(get_first_visits(logs)), hosting_index).select(
        *CLIENT_COLUMNS
    )


def replay_vps(
    runs: DataFrame, logs: DataFrame, sites: ActiveSites, hosting_index: HostingIndex
) -> DataFrame:
    """Compute `detect_vps` results for all VPS runs at once, adding `run_id` and `run_date`."""
    ranges = run_ranges(runs, [VPS_DETECTION])
    run_lookup = Lookup(
        ranges.selectExpr("start", "`end`", "run_id", "date(as_of) AS run_date")
    )
    timeline = Timeline(run_lookup.rows)
    segment_first_visits = get_first_visits(timeline.locate(logs), ["segment"])
    range_first_visits = get_first_visits(
        timeline.spread(segment_first_visits), ["start", "end"]
    )
    clients = enrich_clients(sites.keep(range_first_visits), hosting_index)
    return run_lookup.join(clients, ["start", "end"]).select(
        "run_id", *CLIENT_COLUMNS, "run_date"
    )
