from datetime import datetime

import pytest

from tests.builders import (
    NOON,
    minutes_after_noon,
    make_df,
    make_log,
    make_logs_df,
    collect_sorted,
)
from wafsift.operators.anomalies import merge_into_episodes, highest_scores
from wafsift.operators.behavior import (
    METRICS,
    PRECISION_LIMITS,
    WINDOW_KEY,
    behavior_windows,
)
from wafsift.operators.readings import reading_windows


def test_window_metrics_handle_edge_case_logs(spark):
    logs = [
        make_log(
            1,
            minutes_after_noon(0),
            host_names=["a", None, "a", ""],
            method="GET",
            request_bytes=2**62,
            status_code=400,
        ),
        make_log(
            2,
            minutes_after_noon(4.99),
            host_names=["a"],
            url_path="",
            request_bytes=2**62,
            status_code=399,
        ),
        make_log(
            3,
            minutes_after_noon(1),
            host_names=["a"],
            url_path=None,
            method="get",
            user_agent="",
            server_time=7,
        ),
        make_log(4, minutes_after_noon(1), host_names=["a"]),
        make_log(
            5, minutes_after_noon(5), host_names=["a"], client_ip="", url_path=None
        ),
        make_log(6, None),
        make_log(7, client_ip=None),
        *(
            make_log(8 + n, host_names=names)
            for n, names in enumerate([None, [], [None]])
        ),
    ]
    assert collect_sorted(behavior_windows(make_logs_df(spark, logs))) == [
        ("", "a", minutes_after_noon(5), 0, 0, 0, 0, 0, 0, 0, 0, 1),
        ("10.0.0.1", "", NOON, 1, 1, 0, 2**62, 0, 0, 0, 1, 1),
        ("10.0.0.1", "a", NOON, 2, 2, 1, 2**62, 0, 0, 7, 0.25, 4),
    ]


def test_approximate_counts_are_exact_up_to_precision_limit_and_within_tolerance_above(
    spark,
):
    scan_logs_df = (
        make_logs_df(spark, [make_log(1, status_code=404, server_time=3)])
        .selectExpr("*", "explode(array(0, 1, 2, 40, 300, 400, 5000, 60000)) AS size")
        .selectExpr("*", "explode(sequence(0, size)) AS n")
        .selectExpr(
            "*", "CASE n WHEN 0 THEN NULL WHEN 1 THEN '' ELSE string(n) END AS value"
        )
        .selectExpr(
            "* EXCEPT (client_ip, url_path, method, user_agent)",
            *(
                "string(size) client_ip",
                "value url_path",
                "value method",
                "value user_agent",
            ),
        )
        .repartition(5)
    )
    exact_rows, approx_rows = (
        collect_sorted(behavior_windows(scan_logs_df, exact=is_exact))
        for is_exact in (True, False)
    )
    for exact_row, approx_row in zip(exact_rows, approx_rows, strict=True):
        for column, exact, approx in zip(WINDOW_KEY + METRICS, exact_row, approx_row):
            exceeds_limit = (
                column in PRECISION_LIMITS and exact > PRECISION_LIMITS[column]
            )
            assert approx == (
                pytest.approx(exact, rel=0.05) if exceeds_limit else exact
            )


def test_approximate_counts_do_not_depend_on_order_or_partitioning(spark):
    scan_logs = [
        make_log(n, client_ip=str(cardinality), url_path=f"/{n}")
        for cardinality in (380, 390, 500, 3000)
        for n in range(cardinality)
    ]
    input_dfs = [
        make_logs_df(spark, scan_logs).coalesce(1),
        make_logs_df(spark, scan_logs[::-1]).coalesce(1),
        make_logs_df(spark, scan_logs).repartition(7),
    ]
    baseline, *other_results = (
        collect_sorted(behavior_windows(df, exact=False)) for df in input_dfs
    )
    assert other_results == [baseline, baseline]


def test_readings_without_timestamp_type_or_finite_value_are_dropped(spark):
    rows = [
        (1, minutes_after_noon(1), 7, "a", 1.0),
        (1, minutes_after_noon(1), 7, "a", 1.0),
        (2, minutes_after_noon(59), None, "a", 4.0),
    ]
    rows += [
        (3, NOON, 1, "a", value)
        for value in (None, float("nan"), float("inf"), -float("inf"))
    ]
    rows += [(4, None, 1, "a", 1.0), (5, NOON, 1, None, 1.0)]
    assert collect_sorted(reading_windows(make_df(spark, rows, "events"))) == [
        ("a", NOON, 3, 1, 2, 1, 4)
    ]


SCORED_SCHEMA = """client_ip string, host_name string, window_start timestamp_ntz,
            total_requests bigint, anomaly_score double"""


def test_episode_ends_at_gap_but_not_at_midnight(spark):
    window_starts = [
        minutes_after_noon(715),
        minutes_after_noon(720),
        minutes_after_noon(725),
        minutes_after_noon(735),
    ]
    rows = [("c", "a", start, 10, score) for score, start in enumerate(window_starts)]
    rows.append(("c", "b", minutes_after_noon(730), 1, 9))
    assert collect_sorted(merge_into_episodes(make_df(spark, rows, SCORED_SCHEMA))) == [
        (
            "c",
            "a",
            datetime(2025, 6, 12, 23, 55),
            datetime(2025, 6, 13, 0, 10),
            3,
            30,
            2,
        ),
        ("c", "a", minutes_after_noon(735), minutes_after_noon(740), 1, 10, 3),
        ("c", "b", minutes_after_noon(730), minutes_after_noon(735), 1, 1, 9),
    ]


def test_top_scores_breaks_ties_by_key(spark):
    rows = [(client, host, NOON, 1, 1.0) for client in "baZ" for host in "xy"]
    windows_df = make_df(spark, rows, SCORED_SCHEMA)
    columns = ("host_name", "score_rank", "client_ip")
    assert collect_sorted(highest_scores(windows_df, 3), *columns) == [
        ("x", 1, "Z"),
        ("x", 3, "a"),
        ("y", 2, "Z"),
    ]
    top_per_site_df = highest_scores(windows_df, 1, ["host_name"])
    assert collect_sorted(top_per_site_df, *columns) == [("x", 1, "Z"), ("y", 1, "Z")]
