"""Test that streams match the batch result when fed one file at a time and restarted."""

from dataclasses import replace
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
    make_logs_df,
    make_site_page,
    make_decision_stump,
    collect_sorted,
)
from tests.comparing import assert_same_rows, run_reference_sql
from wafsift.inputs import InputError
from wafsift.sources.tables import Table
from wafsift.stores.logs import LogStore
from wafsift.streaming.detection import (
    start_alerts,
    start_enrichment,
    start_traversal_detection,
    start_vps_detection,
)
from wafsift.streaming.ingest import start_log_ingest
from wafsift.streaming.refresh import start_refreshing_detection
from wafsift.streaming.windows import (
    start_anomaly_scoring,
    start_closed_windows,
    start_live_windows,
)


def delete_last_commit(output_dir):
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    for commits_dir in Path(output_dir).rglob("checkpoint/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_batches_with_replay(start_stream, inputs, table, *batches):
    """Restart the stream for each batch, forcing a replay of the previous micro-batch."""
    output_dir = f"{inputs.data_dir}/out"
    for batch in batches:
        delete_last_commit(output_dir)
        add_file(Path(inputs.data_dir), table, batch)
        result_df = start_stream(inputs, output_dir).wait()
    return result_df


def test_traversal_predictions_are_appended_exactly_once(world):
    result_df = run_batches_with_replay(
        start_traversal_detection,
        world,
        "waf_logs",
        [make_log(1, url_path="/%2e")],
        [make_log(2, None, url_path="..\\")],
    )
    columns = ("log_id", "window_start", "dir_trav_prediction", "forest_prediction")
    assert collect_sorted(result_df, *columns) == [(1, NOON, 0, 1), (2, None, 1, 0)]


def test_enrichment_keeps_active_site_logs_with_null_timestamp_and_ip(
    world, either_plan
):
    first_batch = [make_log(1, referrer="cid=7"), make_log(2, host_names=["b.test"])]
    batches = [first_batch, [make_log(3, None, client_ip=None)]]
    assert collect_sorted(
        run_batches_with_replay(start_enrichment, world, "waf_logs", *batches)
    ) == [
        (1, NOON, "a.test", "10.0.0.1", 64500, "Racks Ltd", True, "7"),
        (3, None, "a.test", None, None, None, False, None),
    ]


def test_each_finding_is_in_exactly_one_payload(world):
    first_batch = [make_log(n, url_path="/../") for n in range(1001)]
    result_df = run_batches_with_replay(
        start_alerts,
        world,
        "waf_logs",
        first_batch,
        [make_log(-1)],
        [make_log(1001, url_path="/../")],
    )
    assert collect_sorted(result_df, "log_id") == [(n,) for n in range(1002)]
    assert collect_sorted(result_df.groupBy("payload_id").count(), "count") == [
        (1,),
        (1,),
        (1000,),
    ]


def test_late_arriving_earlier_log_updates_or_removes_reported_client(world):
    inactive_site = {"host_names": ["b.test"]}
    first_batch = [
        make_log(1, minutes_after_noon(5), client_ip="removed"),
        make_log(2, minutes_after_noon(5)),
        make_log(3, minutes_after_noon(1), client_ip="hidden", **inactive_site),
    ]
    late_logs = [
        make_log(4, minutes_after_noon(1), client_ip="removed", **inactive_site),
        make_log(5, minutes_after_noon(2)),
        make_log(6, minutes_after_noon(5), client_ip="hidden"),
    ]
    result_df = run_batches_with_replay(
        start_vps_detection,
        world,
        "waf_logs",
        first_batch,
        [*late_logs, make_log(7, minutes_after_noon(10))],
    )
    assert collect_sorted(result_df, "window_start", "log_id", "is_vps") == [
        (NOON, 5, True),
        (minutes_after_noon(10), 7, True),
    ]


def test_ingest_ignores_stale_and_duplicate_deliveries(spark, world):
    latest = make_delivery(
        2, 7, minutes_after_noon(2), minutes_after_noon(days=1), "/new"
    )
    rejected = (3, 7, minutes_after_noon(3), "[]")
    batches = [latest, rejected], [
        make_delivery(1, 7, minutes_after_noon(1), NOON, "/old"),
        rejected,
    ]
    result_df = run_batches_with_replay(
        start_log_ingest, world, "log_deliveries", *batches
    )
    assert collect_sorted(result_df, "url_path") == [("/new",)]
    assert LogStore(spark, f"{world.data_dir}/out").quarantine.read().count() == 1


def test_live_windows_match_batch_windows_for_out_of_order_logs(world, small_data):
    logs = pq.read_table(f"{small_data}/waf_logs.parquet")
    result_df = run_batches_with_replay(
        start_live_windows, world, "waf_logs", logs[1::2], logs[::2]
    )
    assert_same_rows(result_df, run_reference_sql("behavior_windows", small_data))


def test_only_on_time_logs_close_windows_and_evict_state(spark, world, tmp_path):
    untimely_logs = [
        make_log(2, minutes_after_noon(1), minutes_after_noon(11, microseconds=1)),
        make_log(3, minutes_after_noon(60), minutes_after_noon(12)),
        make_log(4, None, minutes_after_noon(12)),
    ]
    null_key_logs = [
        make_log(6, minutes_after_noon(15), client_ip=None),
        make_log(7, minutes_after_noon(15), host_names=[None]),
    ]
    batch_before_close = [
        make_log(1, minutes_after_noon(0), minutes_after_noon(10)),
        *untimely_logs,
        make_log(5, minutes_after_noon(15, microseconds=-1)),
        *null_key_logs,
    ]
    assert (
        run_batches_with_replay(
            start_closed_windows, world, "waf_logs", batch_before_close
        ).count()
        == 0
    )

    add_file(tmp_path, "waf_logs", [make_log(8, minutes_after_noon(15))])
    stream = start_closed_windows(world, f"{tmp_path}/out")
    assert collect_sorted(stream.wait(), "window_start", "total_requests") == [
        (NOON, 1)
    ]
    state_df = Table(spark, f"{tmp_path}/out/open").read()
    assert collect_sorted(state_df, "ts") == [
        (minutes_after_noon(15, microseconds=-1),),
        (minutes_after_noon(15),),
    ]

    result_df = run_batches_with_replay(
        start_closed_windows,
        world,
        "waf_logs",
        [make_log(9, minutes_after_noon(4)), make_log(10, minutes_after_noon(5))],
    )
    assert collect_sorted(result_df, "window_start", "total_requests") == [(NOON, 1)]
    assert collect_sorted(
        Table(spark, f"{tmp_path}/out/untimely/rows").read(), "log_id", "reason"
    ) == [(2, "untimely"), (3, "untimely"), (4, "untimely"), (9, "overtaken")]


def test_stream_rejects_ingested_table_and_flat_files(spark, world, tmp_path):
    store = LogStore(spark, f"{tmp_path}/store")
    store.import_logs(make_logs_df(spark, [make_log(1, url_path="/../")]))
    for location in (store.table.root, *store.table.paths()):
        with pytest.raises(InputError):
            start_traversal_detection(
                replace(world, locations={"waf_logs": location}), "unused"
            )


def test_inactive_site_log_closes_active_site_windows(world, either_plan):
    inactive_site = {"host_names": ["b.test"]}
    batches = [make_log(1), make_log(2, **inactive_site)], [
        make_log(3, minutes_after_noon(15), **inactive_site)
    ]
    result_df = run_batches_with_replay(
        start_anomaly_scoring, world, "waf_logs", *batches
    )
    assert collect_sorted(result_df, "host_name", "window_start") == [("a.test", NOON)]


def test_max_files_per_trigger_splits_backlog_into_micro_batches(world, tmp_path):
    for log_id in range(2):
        add_file(tmp_path, "waf_logs", [make_log(log_id)])
    rate_limited_inputs = replace(world, stream_options={"maxFilesPerTrigger": "1"})
    stream = start_traversal_detection(rate_limited_inputs, f"{tmp_path}/out")
    assert stream.wait().count() == 2 and stream.queries[0].lastProgress.batchId == 2


def test_running_stream_reloads_models_and_sites(world, tmp_path):
    both_sites = {"host_names": ["a.test", "b.test"]}
    old_version = world.autoencoder().version
    add_file(
        tmp_path,
        "waf_logs",
        [
            make_log(1, minutes_after_noon(0), **both_sites),
            make_log(2, minutes_after_noon(20), **both_sites),
        ],
    )
    stream = start_refreshing_detection(world, f"{tmp_path}/out", "100 milliseconds")
    try:
        stream.catch_up()
        models_table = pq.read_table(world.location("autoencoder_models"))
        new_model = {**models_table.to_pylist()[0], "model_version": "20260101_000000"}
        add_file(
            tmp_path,
            "autoencoder_models",
            pa.Table.from_pylist([new_model], models_table.schema),
        )
        add_file(
            tmp_path,
            "forest_trees",
            [make_decision_stump(2, "20260101_000000", feature=0, value=0)],
        )
        add_file(tmp_path, "admin_pages", [make_site_page(2, "b.test")])
        add_file(tmp_path, "waf_logs", [make_log(3, minutes_after_noon(40))])
        stream.catch_up()
        add_file(
            tmp_path,
            "forest_trees",
            [make_decision_stump(3, "20270101_000000", feature=9, value=0)],
        )
        add_file(tmp_path, "waf_logs", [make_log(4, minutes_after_noon(41))])
        result_df = stream.catch_up()
    finally:
        stream.stop()
    traversal_df, recon_df = (
        result_df.filter(result_df.detector == name) for name in ("traversal", "recon")
    )
    assert collect_sorted(traversal_df, "log_id", "model_version", "is_flagged") == [
        (1, "20250101_000000", False),
        (2, "20250101_000000", False),
        (3, "20260101_000000", True),
        (4, "20260101_000000", True),
    ]
    assert collect_sorted(recon_df, "window_start", "host_name", "model_version") == [
        (minutes_after_noon(0), "a.test", old_version),
        (minutes_after_noon(20), "a.test", "20260101_000000"),
        (minutes_after_noon(20), "b.test", "20260101_000000"),
    ]
