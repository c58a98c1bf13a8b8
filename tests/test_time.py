from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NOON,
    minutes_after_noon,
    make_df,
    make_log,
    make_logs_df,
    collect_sorted,
)
from wafsift.functions.time import (
    MICROSECOND,
    epoch_seconds,
    format_file_timestamp,
    floor_time,
    last_closed_window,
    format_timestamp,
)
from wafsift.operators import time_ranges

# In the test session's time zone, the second value is in a DST gap and the third in a DST overlap.
TIMESTAMPS = [
    datetime(2025, 6, 1, 10, 58, 30),
    datetime(2025, 3, 9, 2, 34, 59, 999999),
    datetime(2025, 11, 2, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(9999, 12, 31, 23, 59, 59),
]


def test_rounding_and_formatting_ignore_session_time_zone(spark):
    ts = F.col("ts")
    df = make_df(spark, [(dt,) for dt in [*TIMESTAMPS, None]], "ts timestamp_ntz")
    result_df = df.select(
        ts,
        floor_time(ts, 5),
        format_timestamp(ts),
        format_file_timestamp(ts),
        epoch_seconds(ts),
    )
    assert collect_sorted(result_df) == [(None,) * 5] + [
        (
            dt,
            dt.replace(minute=dt.minute // 5 * 5, second=0, microsecond=0),
            f"{dt:%Y-%m-%d %H:%M:%S}",
            f"{dt:%Y%m%d_%H%M}",
            (dt - datetime(1970, 1, 1)) // timedelta(seconds=1),
        )
        for dt in sorted(TIMESTAMPS)
    ]


def test_window_duration_must_evenly_divide_a_day(spark):
    with pytest.raises(ValueError):
        floor_time(F.col("ts"), 7)


def test_reporting_windows_restart_every_hour(spark):
    df = make_df(
        spark, [(TIMESTAMPS[0], m) for m in (7, 15, 90)], "as_of timestamp_ntz, m int"
    )
    actual = collect_sorted(
        df.select("m", *last_closed_window(F.col("as_of"), F.col("m")))
    )
    assert [
        (m, f"{start:%H:%M:%S}", f"{end:%H:%M:%S}") for m, start, end in actual
    ] == [
        (7, "10:49:00", "10:56:00"),
        (15, "10:30:00", "10:45:00"),
        (90, "08:30:00", "10:00:00"),
    ]


@pytest.mark.parametrize(
    ("read_range", "first", "last"),
    [
        (time_ranges.TRAINING_ATTACKS, "2025-06-07", "2025-06-11 23:59:59.999999"),
        (time_ranges.TRAINING_BENIGN, "2025-06-12 11:00", "2025-06-12 12:00"),
        (time_ranges.TRAVERSAL_DETECTION, "2025-06-11", "2025-06-11 09:59:59.999999"),
        (time_ranges.RECON_TRAINING, "2025-06-02", "2025-06-02 23:59:59.999998"),
        (time_ranges.RECON_DETECTION, "2025-06-11", "2025-06-11 00:04:59.999998"),
        (time_ranges.VPS_DETECTION, "2025-06-12 11:50", "2025-06-12 12:00"),
    ],
)
def test_read_range_bounds_have_microsecond_precision(spark, read_range, first, last):
    first = datetime.fromisoformat(first)
    last = datetime.fromisoformat(last)
    timestamps = [None, first - MICROSECOND, first, last, last + MICROSECOND]
    logs = make_logs_df(
        spark, [make_log(log_id, ts) for log_id, ts in enumerate(timestamps)]
    )
    assert collect_sorted(read_range.select(logs, NOON), "ts") == [(first,), (last,)]


def test_timezone_aware_as_of_is_converted_to_utc(spark):
    as_of = datetime(2025, 6, 12, 15, tzinfo=timezone(timedelta(hours=3)))
    logs = make_logs_df(
        spark,
        [make_log(1, minutes_after_noon(-1)), make_log(2, minutes_after_noon(179))],
    )
    assert collect_sorted(time_ranges.VPS_DETECTION.select(logs, as_of), "log_id") == [
        (1,)
    ]
