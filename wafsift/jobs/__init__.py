"""Batch jobs. Each reads from `Inputs`, writes to an output directory and is safe to rerun."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame

# Days per commit for jobs that replay history. Limits the work lost if a run is interrupted.
DAYS_PER_STEP = 7


class JobResult(NamedTuple):
    """A job's main output DataFrame and summary metrics for the run."""

    rows: DataFrame
    summary: dict[str, Any]
