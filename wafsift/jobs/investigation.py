"""Ad hoc investigation of an arbitrary time range, using any detectors and custom thresholds."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.concurrency import run_concurrently
from wafsift.detectors import get_first_visits
from wafsift.functions.predicates import is_rule_hit
from wafsift.functions.time import as_utc, timestamp_literal
from wafsift.inputs import InputError, Inputs
from wafsift.jobs import JobResult
from wafsift.jobs.detection import DETECTORS, validate_detector_names, validate_inputs
from wafsift.models.autoencoder import with_anomaly_score
from wafsift.models.forest_scoring import ATTACK_CUTOFF, with_forest_scores
from wafsift.operators.behavior import behavior_windows
from wafsift.operators.percentiles import ALERT_PERCENTILE, flag_top_scores
from wafsift.operators.time_ranges import between
from wafsift.operators.training_set import with_url_features
from wafsift.sources.tables import Table
from wafsift.sources.workspace import create_local_dataframe

_FINDING_SCHEMA = """
    detector string, log_id bigint, ts timestamp_ntz, client_ip string, host_name string,
    score double, threshold double, model_version string"""
_LOG_COLUMNS = ("log_id", "ts", "client_ip", "host_name")


def _get_traversal_findings(
    inputs: Inputs, logs_df: DataFrame, threshold: float
) -> DataFrame:
    forest = inputs.forest()
    scored_df = with_forest_scores(with_url_features(logs_df), forest).withColumns(
        {
            "is_hit": is_rule_hit(),
            "cutoff": F.lit(threshold),
            "version": F.lit(forest.version),
        }
    )
    unpivot_expr = """
        stack(2, 'rule', is_hit, NULL, NULL, NULL,
                 'forest', probability > cutoff, probability, double(cutoff), version)
        AS (detector, is_found, score, threshold, model_version)"""
    return (
        scored_df.selectExpr(*_LOG_COLUMNS, unpivot_expr)
        .filter("is_found")
        .drop("is_found")
    )


def _get_recon_findings(
    inputs: Inputs,
    logs_df: DataFrame,
    percentile: float | None,
    threshold: float | None,
) -> DataFrame:
    model = inputs.autoencoder()
    scored_df = with_anomaly_score(
        behavior_windows(logs_df, inputs.sites()), model
    ).selectExpr(
        "'recon' AS detector",
        "window_start AS ts",
        "client_ip",
        "host_name",
        "anomaly_score",
    )
    if threshold is None:
        scored_df = flag_top_scores(scored_df, share=percentile / 100).drop(
            "is_anomaly"
        )
    else:
        scored_df = scored_df.withColumn("threshold", F.lit(float(threshold)))
    findings_df = scored_df.filter("anomaly_score > threshold").withColumnRenamed(
        "anomaly_score", "score"
    )
    return findings_df.withColumn("model_version", F.lit(model.version))


def _get_vps_findings(inputs: Inputs, logs_df: DataFrame) -> DataFrame:
    sites, hosting = inputs.sites_and_hosting()
    vps_visits_df = hosting.attach(sites.keep(get_first_visits(logs_df))).filter(
        "is_vps"
    )
    return vps_visits_df.selectExpr("'vps' AS detector", *_LOG_COLUMNS)


def investigate(
    inputs: Inputs,
    start: datetime,
    end: datetime,
    output: str,
    detectors: Sequence[str] = tuple(DETECTORS),
    forest_threshold: float = ATTACK_CUTOFF,
    percentile: float | None = None,
    threshold: float | None = None,
) -> JobResult:
    """Return all findings of the selected detectors from `start` to `end`, with custom thresholds.

    Both bounds are inclusive, except that behaviour windows exclude `end`. A window is flagged if
    its score exceeds either a fixed `threshold` or a `percentile` (0 to 100, default 99) of this
    run's scores. The table at `output` is overwritten atomically; each row includes its model
    version and the run's `settings`.
    """
    start, end = as_utc(start), as_utc(end)
    if percentile is None and threshold is None:
        percentile = 100 * ALERT_PERCENTILE
    error_conditions = {
        "the end lies before the start": end < start,
        "the forest threshold must be from 0 to 1": not 0 <= forest_threshold <= 1,
        "the percentile must be from 0 to 100": not 0 <= (percentile or 0) <= 100,
        "the threshold must be a finite number": not math.isfinite(threshold or 0),
        "give either a percentile or a threshold": None not in (percentile, threshold),
    }
    if errors := [message for message, failed in error_conditions.items() if failed]:
        raise InputError("; ".join(errors))
    validate_detector_names(detectors)
    detectors = sorted(set(detectors))
    validate_inputs(inputs, [DETECTORS[name] for name in detectors])

    logs_df = between(inputs.logs(), timestamp_literal(start), timestamp_literal(end))
    recon_logs_df = logs_df.filter(F.col("ts") < timestamp_literal(end))
    detector_tasks = {
        "traversal": lambda: _get_traversal_findings(inputs, logs_df, forest_threshold),
        "recon": lambda: _get_recon_findings(
            inputs, recon_logs_df, percentile, threshold
        ),
        "vps": lambda: _get_vps_findings(inputs, logs_df),
    }
    findings_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        run_concurrently(inputs.spark, *(detector_tasks[name] for name in detectors)),
        create_local_dataframe(inputs.spark, [], _FINDING_SCHEMA),
    )
    settings = {
        "start": start.isoformat(),
        "end": end.isoformat(),
        "detectors": detectors,
        "forest_threshold": forest_threshold,
        "percentile": percentile,
        "threshold": threshold,
    }
    table = Table(inputs.spark, output)
    table.replace(findings_df.withColumn("settings", F.lit(json.dumps(settings))))
    counts = dict(table.read().groupBy("detector").count().collect())
    return JobResult(
        table.read(), {**settings, "findings": counts, "written_to": table.paths()}
    )
