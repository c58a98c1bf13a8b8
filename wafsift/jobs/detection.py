"""Scheduled detection jobs. Each writes its findings to a table that is overwritten on rerun."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.concurrency import run_concurrently
from wafsift.detectors import detect_recon, detect_traversal, detect_vps
from wafsift.functions.time import (
    as_utc,
    format_file_timestamp,
    last_closed_window,
    timestamp_literal,
    format_timestamp,
)
from wafsift.inputs import InputError, Inputs
from wafsift.jobs import JobResult
from wafsift.operators.anomalies import summarize_top_scores
from wafsift.operators.behavior import WINDOW_INPUTS
from wafsift.operators.time_ranges import (
    RECON_DETECTION,
    TRAVERSAL_DETECTION,
    VPS_DETECTION,
)
from wafsift.sources.tables import Batch, Table

RUN_LABEL_MINUTES = 15


def _make_run_batch(as_of: datetime) -> Batch:
    return Batch(f"run for {as_utc(as_of).isoformat()}")


def _publish_findings(
    findings_df: DataFrame, as_of: datetime, output: str, file_format: str
) -> JobResult:
    table = Table(findings_df.sparkSession, output, file_format=file_format)
    table.replace(findings_df, batches=[_make_run_batch(as_of)])
    return JobResult(table.read(), {"written_to": table.paths()})


def run_traversal_detection(inputs: Inputs, as_of: datetime, output: str) -> JobResult:
    """Apply the signature rule and the latest forest to the previous day's first ten hours."""
    findings_df = detect_traversal(
        TRAVERSAL_DETECTION.select(inputs.logs(), as_of), inputs.forest()
    )
    result_df, summary = _publish_findings(findings_df, as_of, output, "parquet")
    return JobResult(result_df, {**summary, "logs_read": result_df.count()})


def run_recon_detection(inputs: Inputs, as_of: datetime, output: str) -> JobResult:
    """Score behaviour in the previous day's first five minutes, flag the top 1% and write CSV."""
    logs_df = RECON_DETECTION.select(inputs.logs(), as_of)
    flagged_df = detect_recon(logs_df, inputs.sites(), inputs.autoencoder()).drop(
        "threshold"
    )
    findings_df = flagged_df.withColumn(
        "window_start", format_timestamp(F.col("window_start"))
    )
    result_df, summary = _publish_findings(findings_df, as_of, output, "csv")
    return JobResult(
        result_df, {**summary, "highest_scores": summarize_top_scores(findings_df)}
    )


def run_vps_detection(inputs: Inputs, as_of: datetime, output: str) -> JobResult:
    """Write active sites' clients from the last ten minutes to CSV, with user and VPS flag."""
    clients_df = detect_vps(
        VPS_DETECTION.select(inputs.logs(), as_of), *inputs.sites_and_hosting()
    )
    result_df, summary = _publish_findings(clients_df, as_of, output, "csv")
    return JobResult(result_df, {**summary, "clients": result_df.count()})


@dataclass(frozen=True)
class Detector:
    """A detection job, the SQL predicate matching its flagged rows, and its required inputs."""

    run: Callable[[Inputs, datetime, str], JobResult]
    flagged: str
    log_columns: Sequence[str]
    other_tables: Sequence[str]


DETECTORS = {
    "traversal": Detector(
        run_traversal_detection,
        "dir_trav_prediction = 1",
        ["url_path"],
        ["forest_trees"],
    ),
    "recon": Detector(
        run_recon_detection,
        "is_anomaly",
        WINDOW_INPUTS,
        ["admin_pages", "autoencoder_models"],
    ),
    "vps": Detector(
        run_vps_detection,
        "is_vps",
        ["client_ip", "host_names", "referrer"],
        ["admin_pages", "asn_networks", "vps_providers"],
    ),
}


def validate_detector_names(names: Sequence[str]) -> None:
    """Raise `InputError` unless `names` is a non-empty subset of `DETECTORS`."""
    if not names or not set(names) <= set(DETECTORS):
        raise InputError(
            f"choose detectors among {', '.join(DETECTORS)}, not {list(names)}"
        )


def validate_inputs(inputs: Inputs, detectors: Sequence[Detector]) -> None:
    """Raise `InputError` if any table or column required by the detectors is missing."""
    required_columns = {
        table: None for detector in detectors for table in detector.other_tables
    }
    if detectors:
        required_columns["waf_logs"] = {"log_id", "ts"}.union(
            *(d.log_columns for d in detectors)
        )
    run_concurrently(
        inputs.spark,
        *(partial(inputs.require, *item) for item in required_columns.items()),
    )


def run_detectors(
    inputs: Inputs,
    as_of: datetime,
    output: str,
    detectors: Sequence[str] = tuple(DETECTORS),
) -> JobResult:
    """Run the given detectors for `as_of`, writing each to `<output>/<detector>_<run label>`.

    The run label is the start of the last closed 15-minute window. Detectors with complete output
    are skipped, and inputs for the rest are validated before any of them starts. A failing
    detector does not stop the others, but fails the run. Returns one row per detector, with
    counts computed from its stored output.
    """
    validate_detector_names(detectors)
    window_start, _ = last_closed_window(
        timestamp_literal(as_of), F.lit(RUN_LABEL_MINUTES)
    )
    run_label = (
        inputs.spark.range(1)
        .select(format_file_timestamp(window_start))
        .collect()[0][0]
    )
    output_tables = {
        name: Table(inputs.spark, f"{output}/{name}_{run_label}") for name in detectors
    }
    pending = [
        name
        for name, table in output_tables.items()
        if not table.has_applied(_make_run_batch(as_of))
    ]

    validate_inputs(inputs, [DETECTORS[name] for name in pending])
    tasks = (
        partial(DETECTORS[name].run, inputs, as_of, output_tables[name].root)
        for name in pending
    )
    run_concurrently(inputs.spark, *tasks)

    count_dfs = (
        table.read().selectExpr(
            f"'{name}' AS detector",
            f"'{run_label}' AS run_label",
            "count(*) AS n_rows",
            f"count_if({DETECTORS[name].flagged}) AS n_flagged",
        )
        for name, table in output_tables.items()
    )
    return JobResult(
        reduce(DataFrame.union, count_dfs), {"run_label": run_label, "ran": pending}
    )
