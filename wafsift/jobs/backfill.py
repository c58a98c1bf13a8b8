"""Jobs that backfill the scheduled detectors into tables partitioned by day."""

from __future__ import annotations

from collections.abc import Collection
from itertools import batched

from pyspark.sql import functions as F

from wafsift.detectors import detect_recon, replay_vps
from wafsift.inputs import Inputs
from wafsift.jobs import DAYS_PER_STEP, JobResult
from wafsift.operators.behavior import WINDOW_KEY
from wafsift.operators.time_ranges import VPS_DETECTION, filter_by_days
from wafsift.sources.tables import Batch, Table


def backfill_recon(
    inputs: Inputs, output: str, days: Collection[str] | None = None
) -> JobResult:
    """Flag anomalies in each five-minute window using that window's 99th percentile score.

    If `days` (`yyyy-MM-dd`) is given, only those days are read and overwritten.
    """
    logs_df = filter_by_days(inputs.logs(), days)
    flagged_df = detect_recon(
        logs_df, inputs.sites(), inputs.autoencoder(), per=["window_start"]
    )
    result_df = flagged_df.selectExpr(
        *WINDOW_KEY,
        "anomaly_score",
        "threshold",
        "is_anomaly",
        "date(window_start) AS log_date",
    )
    table = Table(inputs.spark, output, day_column="log_date")
    table.replace(result_df, days)
    return JobResult(
        table.read().drop("log_date"), {"stored_days": len(table.folders())}
    )


def backfill_vps(
    inputs: Inputs, output: str, days_per_step: int = DAYS_PER_STEP
) -> JobResult:
    """Replay VPS detection for every scheduled run.

    Each step processes and commits `days_per_step` days. A restart skips days whose runs are all
    committed, and reprocesses any day that has new runs.
    """
    runs_df = inputs.table("job_runs").filter(
        F.col("job_name") == VPS_DETECTION.job_name
    )
    runs_df = runs_df.selectExpr("*", "string(date(as_of)) AS day")
    table = Table(inputs.spark, output, day_column="run_date")
    daily_batches = sorted(
        Batch(*row) for row in runs_df.groupBy("day").count().collect()
    )
    pending_batches = [batch for batch in daily_batches if not table.has_applied(batch)]

    sites, hosting = inputs.sites_and_hosting()
    # If there are no runs, execute one empty step so the table is still created.
    for step_batches in (
        batched(pending_batches, days_per_step) if daily_batches else [()]
    ):
        step_days = [batch.source for batch in step_batches]
        step_runs_df = runs_df.filter(F.col("day").isin(step_days))
        table.replace(
            replay_vps(step_runs_df, inputs.logs(), sites, hosting),
            step_days,
            step_batches,
        )
    summary = {"replayed_days": [batch.source for batch in pending_batches]}
    return JobResult(table.read().drop("run_date"), summary)
