"""Report tests using six synthetic logs and hand-computed expected rows."""

import json

import numpy as np
import pytest

from tests.builders import (
    ATTACK_FIELDS,
    NOON,
    add_file,
    minutes_after_noon,
    make_log,
    make_site_page,
    make_decision_stump,
    collect_sorted,
)
from wafsift.inputs import Inputs
from wafsift.jobs.investigation import investigate
from wafsift.plans.catalog import QUERIES

TODAY = NOON.date()
YESTERDAY = minutes_after_noon(days=-1).date()
LAST_MOMENT = minutes_after_noon(5, microseconds=-1)
HOSTED = "10.0.0.1"
NEIGHBOUR = "10.0.0.2"
HOME = "9.9.9.9"
USER_FIELDS = {"referrer": "cid=u"}
SITES = ["a.test", "a.test", "b.test"]

LOGS = [
    make_log(1, NOON, url_path="/../", status_code=400, **USER_FIELDS, **ATTACK_FIELDS),
    make_log(
        2,
        LAST_MOMENT,
        url_path="/../",
        status_code=399,
        host_names=SITES,
        **USER_FIELDS,
    ),
    make_log(
        3, minutes_after_noon(5), client_ip=NEIGHBOUR, url_path="/%2e", **ATTACK_FIELDS
    ),
    make_log(4, None, client_ip="", url_path="..\\", host_names=[""]),
    make_log(
        5,
        minutes_after_noon(1),
        minutes_after_noon(30),
        client_ip=HOME,
        url_path=None,
        **USER_FIELDS,
    ),
    make_log(
        6,
        minutes_after_noon(-1440),
        client_ip=None,
        url_path="%2E%2E/../",
        host_names=[None, "a.test"],
        **ATTACK_FIELDS,
    ),
]
RUNS = [
    (1, "vps_detection", minutes_after_noon(10, microseconds=1), 5),
    (2, "vps_detection", minutes_after_noon(10, microseconds=1), None),
    (3, "recon_detection", minutes_after_noon(58, seconds=30), 7),
    (4, "traversal_training", NOON, 90),
    (5, "VPS_detection", NOON, 0),
]

# Window anomaly scores for HOSTED and HOME; NEIGHBOUR scores 0. The threshold equals LOW.
HIGH, LOW = 4.25 / 9, 0.25 / 9


def make_constant_autoencoder():
    """Build a model that reconstructs scaled `total_requests` as 0.5 and other features as 0."""
    shapes = {"1": (6, 9), "2": (3, 6), "3": (6, 3), "4": (9, 6)}
    return {
        **{f"w{layer}": np.zeros(shape).tolist() for layer, shape in shapes.items()},
        **{f"b{layer}": [0.0] * shape[0] for layer, shape in shapes.items()},
        "b4": [0.0] * 8 + [0.5],
        "feature_min": [1.0] + [0.0] * 8,
        "feature_max": [3.0] + [0.0] * 6 + [0.25, 2.0],
        **{"model_version": "20250101_000000", "ld": 3, "lr": 0.1, "threshold": LOW},
    }


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("by hand")
    length_stump = make_decision_stump(1, "20240101_000000", feature=0, value=2)
    traversal_stump = make_decision_stump(2, "20250101_000000", feature=3, value=0)
    add_file(input_dir, "waf_logs", LOGS)
    add_file(input_dir, "job_runs", RUNS)
    add_file(input_dir, "admin_pages", [make_site_page(1, "a.test", "idle.test")])
    add_file(input_dir, "asn_networks", [("10.0.0.0/24", 64500, "Racks Ltd")])
    add_file(input_dir, "vps_providers", [("racks",)])
    add_file(input_dir, "forest_trees", [length_stump, traversal_stump])
    add_file(input_dir, "autoencoder_models", [make_constant_autoencoder()])
    return Inputs(spark, str(input_dir))


# Query name -> expected rows. A (name, filter, total row count) key skips the trivial rows.
EXPECTED = {
    ("rule_pattern_hits", "n_logs + n_only + n_paths + n_attacks > 0", 10): [
        (2, "%2e%2e/", 1, 0, 1, 1),
        (3, "../", 3, 2, 2, 2),
        (6, "..\\", 1, 1, 1, 0),
    ],
    "rule_label_disagreements": [
        ("missed_by_firewall", "..\\", 1, 0, None, None),
        ("missed_by_firewall", "/../", 1, 1, LAST_MOMENT, LAST_MOMENT),
        ("missed_by_rule", "/%2e", 1, 1, minutes_after_noon(5), minutes_after_noon(5)),
    ],
    "traversal_window_summary": [
        (HOSTED, "a.test", NOON, 2, 1, 2, 2, 2),
        (HOSTED, "b.test", NOON, 1, 1, 1, 1, 1),
        (NEIGHBOUR, "a.test", minutes_after_noon(5), 1, 1, 0, 1, 1),
    ],
    "rule_forest_comparison": [
        *(
            (YESTERDAY, detector, 1, 0, 0, 0, 1, 1)
            for detector in ("either", "forest", "rule")
        ),
        (TODAY, "either", 2, 1, 0, 1, 2 / 3, 1),
        (TODAY, "forest", 2, 1, 0, 1, 2 / 3, 1),
        (TODAY, "rule", 1, 1, 1, 1, 0.5, 0.5),
    ],
    "forest_version_comparison": [
        ("20240101_000000", 3, 2, 0, 1, 4 / 6, 1, False),
        ("20250101_000000", 3, 1, 0, 2, 5 / 6, 0, True),
    ],
    "network_behavior_windows": [
        (64500, "a.test", NOON, 1, 1, *[0] * 6, 0.5, 2),
        (64500, "a.test", minutes_after_noon(5), 1, 1, *[0] * 6, 0, 1),
        (64500, "b.test", NOON, 1, 1, *[0] * 6, 0, 1),
    ],
    "vps_provider_traffic": [(TODAY, "racks", 3, 2, 1, 2, 1 / 3)],
    "vps_user_accounts": [("a.test", "u", 3, 2, 2, 1, NOON, LAST_MOMENT)],
    "host_coverage": [
        ("", "none", 1, 0, 1, None),
        ("a.test", "MA", 5, 3, 3, minutes_after_noon(5)),
        ("b.test", "none", 1, 1, 1, LAST_MOMENT),
        ("idle.test", "MA", 0, 0, 0, None),
    ],
    ("log_field_coverage", "n_logs = 5 AND n_null < 5", 28): [
        (TODAY, "client.ip", 5, 0, 1, 0.8),
        (TODAY, "host.name", 5, 0, 1, 0.8),
        (TODAY, "http.request.referrer", 5, 2, 0, 0.6),
        (TODAY, "http.response.status_code", 5, 3, 0, 0.4),
        (TODAY, "ts", 5, 1, 0, 0.8),
        (TODAY, "url.path", 5, 1, 0, 0.8),
        (TODAY, "waf.log_type", 5, 0, 0, 1),
    ],
    "client_detection_summary": [
        (HOSTED, 2, 2, 2, 1, HIGH, True, 3),
        (NEIGHBOUR, 1, 0, 1, 0, 0, True, 2),
        (HOME, 1, 0, 0, 0, LOW, False, 0),
    ],
    "site_daily_report": [
        ("a.test", YESTERDAY, 1, 0, 0, 1, 0),
        ("a.test", TODAY, 4, 3, 2, 2, 1),
    ],
    ("scaler_drift", "n_below + n_above > 0 OR mean_scaled != 0", 9): [
        (TODAY, "distinct_urls", 3, 1, 0, -1 / 6, 0),
        (TODAY, "error_ratio", 3, 0, 1, 2 / 3, 2),
        (TODAY, "total_requests", 3, 0, 0, 2 / 3, 1),
    ],
    ("autoencoder_reconstruction", "squared_error > 0", 27): [
        (HOSTED, "a.test", NOON, "error_ratio", 2, 0, 4),
        (HOSTED, "a.test", NOON, "total_requests", 1, 0.5, 0.25),
        (HOME, "a.test", NOON, "distinct_urls", -0.5, 0, 0.25),
    ],
    "polling_missed_logs": [
        (1, NOON, NOON, HOSTED, 0, "not_covered"),
        (5, minutes_after_noon(1), minutes_after_noon(30), HOME, 2, "late"),
    ],
    "last_closed_windows": [
        (1, minutes_after_noon(5), minutes_after_noon(10), "20250612_1205", 1, 1),
        (3, minutes_after_noon(49), minutes_after_noon(56), "20250612_1249", 0, 0),
        (4, minutes_after_noon(-90), NOON, "20250612_1030", 0, 0),
    ],
    ("threshold_tradeoff", "setting IN (9, 10, 50, 90)", 198): [
        ("forest", 9, 0.09, 3, 3, 0, 0, 0.5, 1),
        ("forest", 10, 0.1, 3, 1, 0, 2, 0.75, 1),
        ("forest", 50, 0.5, 3, 1, 0, 2, 0.75, 1),
        ("forest", 90, 0.9, 0, 0, 3, 3, 0, 0),
        ("recon", 9, pytest.approx(0.18 * LOW), 1, 1, 1, 0, 0.5, 0.5),
        ("recon", 10, pytest.approx(0.2 * LOW), 1, 1, 1, 0, 0.5, 0.5),
        ("recon", 50, LOW, 1, 0, 1, 1, 1, 0.5),
        ("recon", 90, pytest.approx(0.2 * LOW + 0.8 * HIGH), 1, 0, 1, 1, 1, 0.5),
    ],
}


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: np.ravel(case)[0])
def test_report_matches_expected_rows(spark, tables, case):
    query_name, condition, expected_count = (
        (case, "true", None) if isinstance(case, str) else case
    )
    report_df = QUERIES[query_name](spark, tables)
    assert collect_sorted(report_df.filter(condition)) == EXPECTED[case]
    assert expected_count is None or report_df.count() == expected_count


def test_run_log_counts_respect_time_range_boundaries(spark, tables):
    assert collect_sorted(
        QUERIES["run_time_ranges"](spark, tables), "run_id", "range_kind", "n_logs"
    ) == [
        (1, "logs", 3),
        (2, "logs", 3),
        (3, "logs", 0),
        (4, "attacks", 1),
        (4, "benign", 1),
    ]


def test_window_with_any_finding_is_not_normal(spark, tables):
    baseline_df = QUERIES["autoencoder_normal_baseline"](spark, tables)
    assert collect_sorted(baseline_df, "client_ip", "is_normal") == [
        (HOSTED, False),
        (NEIGHBOUR, False),
        (HOME, True),
    ]


@pytest.mark.parametrize("limit", [{"percentile": 0}, {"threshold": LOW}])
def test_investigation_returns_findings_in_time_range(tables, tmp_path, limit):
    findings_df, summary = investigate(
        tables,
        NOON,
        minutes_after_noon(5),
        str(tmp_path),
        forest_threshold=0.1,
        **limit,
    )
    assert collect_sorted(
        findings_df, "detector", "log_id", "ts", "score", "threshold"
    ) == [
        ("forest", 1, NOON, 0.9, 0.1),
        ("forest", 2, LAST_MOMENT, 0.9, 0.1),
        ("forest", 3, minutes_after_noon(5), 0.9, 0.1),
        ("recon", None, NOON, HIGH, LOW),
        ("rule", 1, NOON, None, None),
        ("rule", 2, LAST_MOMENT, None, None),
        ("vps", 1, NOON, None, None),
        ("vps", 3, minutes_after_noon(5), None, None),
    ]
    assert (
        limit.items()
        <= json.loads(findings_df.first().settings).items()
        <= summary.items()
    )
