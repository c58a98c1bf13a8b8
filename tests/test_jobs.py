"""Tests for the scheduled jobs, run through the CLI where relevant."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NOON,
    add_file,
    minutes_after_noon,
    make_delivery,
    make_log,
    make_decision_stump,
    collect_sorted,
)
from tests.comparing import assert_same_rows, run_reference_sql
from wafsift import cli
from wafsift.inputs import InputError
from wafsift.jobs.backfill import backfill_recon, backfill_vps
from wafsift.jobs.detection import run_detectors, run_vps_detection
from wafsift.models.versions import ModelError
from wafsift.plans.catalog import QUERIES
from wafsift.sources.tables import Table
from wafsift.stores import findings

YESTERDAY = datetime(2025, 6, 11, 0, 1)


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Run a CLI command in the test Spark session and return stdout, or stderr on failure."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def run_command(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.out if status == 0 else captured.err

    return run_command


def test_vps_detection_excludes_client_first_seen_on_another_host(world, tmp_path):
    logs = [
        make_log(
            1,
            minutes_after_noon(-9),
            client_ip="10.0.0.2",
            host_names=["b.test", "a.test"],
        ),
        make_log(2, minutes_after_noon(-8), client_ip="10.0.0.2"),
        make_log(4, minutes_after_noon(-10), referrer="?cid=second"),
        make_log(3, minutes_after_noon(-10), referrer="?cid=first"),
        make_log(5, minutes_after_noon(-11), referrer="?cid=too-early"),
        make_log(6, client_ip="junk"),
        make_log(7, client_ip=""),
    ]
    add_file(tmp_path, "waf_logs", logs)
    result_df, summary = run_vps_detection(world, NOON, f"{tmp_path}/out")
    assert summary["clients"] == 2
    assert collect_sorted(result_df) == [
        (minutes_after_noon(-10), "a.test", "10.0.0.1", "first", True, "Racks Ltd"),
        (NOON, "a.test", "junk", None, False, None),
    ]


def test_run_without_clients_reports_zero_and_writes_header_only(world, tmp_path, run):
    summary = json.loads(
        run("detect-vps", "--data", tmp_path, "--output", tmp_path / "out")
    )
    (csv_path,) = Path(*summary["written_to"]).glob("*.csv")
    assert summary["clients"] == 0
    assert (
        csv_path.read_text() == "ts,host_name,client_ip,user_id,is_vps,vps_provider\n"
    )


def test_restart_runs_only_unfinished_detectors(world, tmp_path):
    scan_logs = [make_log(n, YESTERDAY, url_path=f"/../{n}") for n in range(50)]
    add_file(
        tmp_path,
        "waf_logs",
        [*scan_logs, make_log(50, YESTERDAY, client_ip="other"), make_log(51)],
    )
    add_file(
        tmp_path,
        "forest_trees",
        [make_decision_stump(2, "20250202_000000", feature=9, value=0)],
    )
    output_dir = f"{tmp_path}/out"
    detectors = ["vps", "traversal", "recon"]
    with pytest.raises(ModelError):
        run_detectors(world, NOON, output_dir, detectors)

    add_file(
        tmp_path,
        "forest_trees",
        [make_decision_stump(3, "20250303_000000", feature=3, value=0)],
    )
    label = "20250612_1145"
    for expected_to_run in (["traversal"], []):
        result_df, summary = run_detectors(world, NOON, output_dir, detectors)
        assert summary == {"run_label": label, "ran": expected_to_run}
        assert collect_sorted(result_df) == [
            ("recon", label, 2, 1),
            ("traversal", label, 51, 50),
            ("vps", label, 1, 1),
        ]
    assert {path.name for path in Path(output_dir).iterdir()} == {
        f"{name}_{label}" for name in detectors
    }


def test_results_are_not_reused_across_as_of_times_with_same_run_label(world, tmp_path):
    add_file(tmp_path, "waf_logs", [make_log(1, minutes_after_noon(-1))])
    for as_of, expected_count in [(NOON, 1), (minutes_after_noon(10), 0), (NOON, 1)]:
        assert (
            run_detectors(world, as_of, f"{tmp_path}/out", ["vps"]).rows.first().n_rows
            == expected_count
        )


def test_invalid_inputs_fail_before_writing_output(world, tmp_path, run):
    output_dir = tmp_path / "out"
    stderr = run(
        "detect",
        "--data",
        tmp_path,
        "--table",
        f"asn_networks={tmp_path}/absent",
        "--output",
        output_dir,
        status=1,
    )
    assert "asn_networks" in stderr
    add_file(
        tmp_path,
        "bare",
        pa.table({"log_id": [1], "ts": [NOON], "url": [{"query": "q"}]}),
    )
    with pytest.raises(InputError, match="path"):
        run_detectors(
            replace(world, locations={"waf_logs": world.location("bare")}),
            NOON,
            str(output_dir),
            ["traversal"],
        )
    assert not output_dir.exists()


def test_corrupt_file_fails_run_despite_ignore_corrupt_files(spark, world, tmp_path):
    (tmp_path / "waf_logs.parquet" / "damaged.parquet").write_text(
        "deliberately not Parquet"
    )
    spark.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    try:
        with pytest.raises(Exception, match="damaged.parquet"):
            run_vps_detection(world, NOON, f"{tmp_path}/out")
    finally:
        spark.conf.unset("spark.sql.files.ignoreCorruptFiles")
    assert not Table(spark, f"{tmp_path}/out").exists()


def test_recon_backfill_rerun_overwrites_only_requested_day(world, tmp_path):
    add_file(tmp_path, "waf_logs", [make_log(1, YESTERDAY), make_log(2)])
    backfill_recon(world, f"{tmp_path}/out")
    add_file(
        tmp_path,
        "waf_logs",
        [make_log(3, YESTERDAY, client_ip="late"), make_log(4, client_ip="late")],
    )
    result_df, _ = backfill_recon(world, f"{tmp_path}/out", days=["2025-06-11"])
    daily_clients_df = result_df.selectExpr("day(window_start)", "client_ip")
    assert collect_sorted(daily_clients_df) == [
        (11, "10.0.0.1"),
        (11, "late"),
        (12, "10.0.0.1"),
    ]


def test_vps_backfill_processes_only_days_with_new_runs(world, tmp_path):
    add_file(
        tmp_path,
        "waf_logs",
        [
            make_log(1, YESTERDAY),
            make_log(2, minutes_after_noon(-1)),
            make_log(3, minutes_after_noon(3)),
        ],
    )
    add_file(
        tmp_path,
        "job_runs",
        [(1, "vps_detection", YESTERDAY, 5), (2, "vps_detection", NOON, 5)],
    )
    _, summary = backfill_vps(world, f"{tmp_path}/out", days_per_step=1)
    assert summary["replayed_days"] == ["2025-06-11", "2025-06-12"]
    new_runs = [
        (3, "vps_detection", NOON, None),
        (4, "vps_detection", minutes_after_noon(10), 0),
        (5, "cleanup", NOON, 5),
    ]
    add_file(tmp_path, "job_runs", new_runs)
    result_df, summary = backfill_vps(world, f"{tmp_path}/out")
    assert summary["replayed_days"] == ["2025-06-12"]
    assert collect_sorted(result_df, "run_id", "ts") == [
        (1, YESTERDAY),
        (2, minutes_after_noon(-1)),
        (3, minutes_after_noon(-1)),
        (4, minutes_after_noon(3)),
    ]


def test_ingested_files_can_be_queried_as_logs(tmp_path, run):
    deliveries = [
        make_delivery(1, 7, NOON, NOON, "/old"),
        *[make_delivery(2, 7, minutes_after_noon(microseconds=1), YESTERDAY, "/../")]
        * 2,
    ]
    deliveries.append((3, 8, NOON, None))
    columns = ("delivery_id", "log_id", "received_at", "body")
    lines = (
        json.dumps(dict(zip(columns, row)), default=datetime.isoformat)
        for row in deliveries
    )
    (tmp_path / "queue.jsonl").write_text("\n".join(lines))
    summary = json.loads(
        run(
            "ingest",
            "--source",
            tmp_path / "queue.jsonl",
            "--output",
            tmp_path / "store",
        )
    )
    assert summary == {"accepted": 2, "replaced": 1, "rejected": 1}
    (partition_dir,) = (tmp_path / "store/logs").glob("log_date=*")
    assert partition_dir.name == "log_date=2025-06-11"

    table_override = f"waf_logs={tmp_path}/store/logs"
    run(
        "query",
        "traversal_rule_flags",
        "--data",
        tmp_path,
        "--table",
        table_override,
        "--output",
        tmp_path / "flags",
        "--format",
        "csv",
    )
    (csv_path,) = (tmp_path / "flags").glob("*.csv")
    assert csv_path.read_text() == "log_id,url_path,dir_trav_prediction\n7,/../,1\n"


def test_job_query_respects_as_of_option(world, tmp_path, run):
    add_file(
        tmp_path, "waf_logs", [make_log(1, YESTERDAY, client_ip="earlier"), make_log(2)]
    )
    options = ("--data", tmp_path, "--as-of", YESTERDAY.isoformat())
    stdout = run("query", "vps_detection_job", *options)
    assert "earlier" in stdout and "10.0.0.1" not in stdout
    assert "takes no --as-of" in run("query", "url_features", *options, status=1)


@pytest.mark.parametrize(
    "options",
    [
        "--end 20250101",
        "--percentile 101",
        "--forest-threshold 2",
        "--percentile 9 --threshold 1",
    ],
)
def test_investigate_rejects_invalid_options(world, tmp_path, run, options):
    path_options = ("--data", tmp_path, "--output", tmp_path / "out")
    run(
        "investigate",
        *path_options,
        "--start",
        NOON,
        "--end",
        NOON,
        *options.split(),
        status=1,
    )
    assert not (tmp_path / "out").exists()


def test_saved_series_model_batch_and_streaming_scores_match(
    spark, small_data, tmp_path, run
):
    model_dir = tmp_path / "models"
    batch_dir = tmp_path / "scores"
    stream_dir = tmp_path / "live"
    options = ("--data", small_data, "--output")
    assert "no model" in run(
        "score-series", *options, batch_dir, "--model", model_dir, status=1
    )
    assert "no readings" in run(
        "train-series", *options, model_dir, "--as-of", "2000-01-01", status=1
    )
    hourly_pdf = QUERIES["series_model_job"](
        spark, small_data, str(tmp_path)
    ).toPandas()
    train_pdf = hourly_pdf[hourly_pdf.phase == "train"]
    residuals = hourly_pdf.filter(like="scaled_").to_numpy()
    residuals = residuals - hourly_pdf.filter(like="reconstructed_").to_numpy()
    assert hourly_pdf.anomaly_score.tolist() == pytest.approx(
        (residuals**2).mean(axis=1)
    )
    assert hourly_pdf.threshold.unique() == pytest.approx(
        [train_pdf.anomaly_score.quantile(0.99)]
    )
    assert (train_pdf.scaled_value_max.min(), train_pdf.scaled_value_max.max()) == (
        0,
        1,
    )

    model_options = ("--model", model_dir, "--threshold", 0.01)
    run("score-series", *options, batch_dir, *model_options)
    events = pq.read_table(f"{small_data}/events.parquet")
    for micro_batch in (events[1::2], events[::2]):
        add_file(tmp_path, "events", micro_batch)
        run(
            "stream",
            "series",
            "--data",
            tmp_path,
            "--output",
            stream_dir,
            *model_options,
        )
    streamed_df = (
        Table(spark, f"{stream_dir}/windows").read().drop("log_date", "time_slot")
    )
    assert_same_rows(
        streamed_df, Table(spark, str(batch_dir)).read().select(streamed_df.columns)
    )
    assert collect_sorted(streamed_df.select("threshold").distinct()) == [(0.01,)]


def test_score_series_rejects_model_with_mismatched_metrics(
    inputs, small_data, tmp_path, run
):
    Table(inputs.spark, str(tmp_path)).append(inputs.table("autoencoder_models"))
    options = ("--data", small_data, "--model", tmp_path, "--output", tmp_path / "out")
    assert "n_readings" in run("score-series", *options, status=1)


def test_corrected_log_retracts_finding_after_interrupted_ingest(
    spark, world, tmp_path, monkeypatch
):
    add_file(
        tmp_path,
        "waf_logs",
        [
            make_log(1, YESTERDAY, url_path="/../"),
            make_log(2),
            make_log(3, minutes_after_noon(5)),
        ],
    )
    store = findings.FindingStore(world, f"{tmp_path}/out")
    store.import_logs(world.logs())
    assert collect_sorted(store.read().where("rule_hits = 1"), "total_requests") == [
        (1,)
    ]

    def interrupt(*_):
        raise InterruptedError

    add_file(
        tmp_path,
        "log_deliveries",
        [make_delivery(1, 1, NOON, NOON, "/%2e"), (2, 3, NOON, "{")],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(findings, "rewrite_keys", interrupt)
        store.ingest(world.table("log_deliveries"))
    findings_df = QUERIES["ingest_to_findings_job"](
        spark, world, f"{tmp_path}/out", cuts=[]
    )
    assert collect_sorted(
        findings_df,
        "window_start",
        "total_requests",
        "rule_hits",
        "forest_hits",
        "is_vps",
    ) == [(NOON, 2, 0, 1, True), (minutes_after_noon(5), 1, 0, 0, True)]


def test_compaction_merges_files_and_preserves_logs(spark, tmp_path, run):
    deliveries = [
        make_delivery(
            n, n % 3, minutes_after_noon(days=n // 2), minutes_after_noon(n), f"/{n}"
        )
        for n in range(4)
    ]
    add_file(
        tmp_path,
        "log_deliveries",
        [*deliveries, make_delivery(9, 9, NOON, YESTERDAY, None)],
    )
    assert collect_sorted(
        QUERIES["log_compaction_job"](spark, str(tmp_path), f"{tmp_path}/out")
    ) == [
        (YESTERDAY.date(), 1, 1, 0, YESTERDAY, YESTERDAY, 9, 1, 1),
        (NOON.date(), 3, 1, 3, minutes_after_noon(1), minutes_after_noon(3), 3, 2, 1),
    ]
    expected = run_reference_sql("typed_logs", tmp_path)
    logs_table = Table(spark, f"{tmp_path}/out/logs")
    assert_same_rows(logs_table.read().select(expected.column_names), expected)
    assert json.loads(run("compact", "--root", logs_table.root))["compacted_days"] == []


def test_queries_command_lists_every_query_with_description(run):
    lines = run("queries").splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(len(line.split()) > 3 for line in lines)
