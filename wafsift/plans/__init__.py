"""Predefined queries: functions that take a session and an input folder and return a DataFrame.

`data` is the folder of input tables, or an `Inputs` with custom table locations. Queries that
write data accept an `output` folder, which defaults to a new one under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from datetime import datetime

from wafsift.inputs import Inputs

Data = str | Inputs

# Default as-of time for scheduled jobs. It is fixed so that a query over the same input tables
# always returns the same rows.
DEFAULT_AS_OF = datetime(2025, 6, 12, 12)

# Default batch cutoffs for queries that replay historical data incrementally.
DEFAULT_LOG_CUTS = (datetime(2025, 6, 3), datetime(2025, 6, 11, 0, 3))
DEFAULT_DOWNLOAD_CUTS = (datetime(2025, 6, 7),)

# Defaults for the investigation time range and the time series training cutoff.
DEFAULT_RANGE = (datetime(2025, 6, 2, 9, 2, 30), datetime(2025, 6, 12, 11, 50))
DEFAULT_SERIES_AS_OF = datetime(2024, 1, 21)
