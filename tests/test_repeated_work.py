"""Tests that each batch is read once and only the affected results are recomputed."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NOON,
    add_file,
    minutes_after_noon,
    make_delivery,
    make_df,
    make_log,
    make_logs_df,
    make_site_page,
    collect_sorted,
)
from tests.comparing import assert_same_rows
from wafsift.detectors import with_traversal_verdicts
from wafsift.inputs import Inputs
from wafsift.jobs import alerts
from wafsift.models.autoencoder import with_anomaly_flag
from wafsift.operators import lookup
from wafsift.operators.behavior import WINDOW_KEY, behavior_windows
from wafsift.sources.tables import Batch, Table
from wafsift.stores import findings
from wafsift.stores.outbox import Outbox
from wafsift.stores.windows import WindowStore


def with_read_counter(df):
    """Return an instrumented `df` and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.fixture
def opened(monkeypatch):
    """Count how often each stored table is opened for reading, keyed by folder name."""
    open_counts = Counter()
    original_read_folders = Table.read_folders

    def spy_read_folders(table, folders):
        open_counts[table.root.rpartition("/")[2]] += 1
        return original_read_folders(table, folders)

    monkeypatch.setattr(Table, "read_folders", spy_read_folders)
    return open_counts


def test_correction_is_parsed_and_looked_up_once_and_rescores_only_its_window(
    spark, world, tmp_path, monkeypatch, opened
):
    store = findings.FindingStore(world, f"{tmp_path}/out")
    scored_ids = []
    unrelated_logs = [make_log(n, client_ip=f"10.0.0.{n}") for n in range(3, 20)]
    store.import_logs(make_logs_df(spark, [make_log(1), make_log(2), *unrelated_logs]))

    def spy_traversal_verdicts(logs_df, forest):
        scored_ids.extend(collect_sorted(logs_df.select("log_id").distinct()))
        return with_traversal_verdicts(logs_df, forest)

    monkeypatch.setattr(findings, "with_traversal_verdicts", spy_traversal_verdicts)
    opened.clear()
    batch_df, rows_read = with_read_counter(
        make_df(spark, [make_delivery(1, 1, NOON, NOON, "/new")], "log_deliveries")
    )
    store.ingest(batch_df)
    assert (rows_read.value, opened["logs"], scored_ids) == (1, 2, [(1,), (2,)])
    updated_df = store.read().filter("client_ip = '10.0.0.1'")
    assert (
        collect_sorted(updated_df, "total_requests", "distinct_urls"),
        store.read().count(),
    ) == ([(2, 2)], 18)


def test_findings_handle_edge_case_logs_and_bloom_filter_false_positives(
    spark, world, tmp_path, monkeypatch
):
    original_keep = lookup.KeyBloomFilter.keep

    def keep_with_false_positives(self, df):
        if "window_start" not in df.columns:
            return original_keep(self, df)
        is_false_positive = F.col("client_ip") == "10.0.0.9"
        return original_keep(self, df.filter(~is_false_positive)).union(
            df.filter(is_false_positive)
        )

    monkeypatch.setattr("wafsift.operators.upsert._MOST_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup.KeyBloomFilter, "keep", keep_with_false_positives)
    store = findings.FindingStore(world, f"{tmp_path}/out")
    edge_case_logs = [
        make_log(1, minutes_after_noon(10)),
        make_log(1, minutes_after_noon(15)),
        make_log(2, None),
        make_log(3, client_ip=None),
    ]
    edge_case_logs += [
        make_log(4, host_names=None),
        make_log(5, host_names=[None, "a.test", "a.test", "b.test"]),
    ]
    edge_case_logs += [
        make_log(6, minutes_after_noon(5), host_names=["b.test"]),
        make_log(7, minutes_after_noon(5), host_names=["b.test", "a.test"]),
    ]
    store.import_logs(
        make_logs_df(
            spark,
            [
                *edge_case_logs,
                make_log(8, minutes_after_noon(5)),
                make_log(9, client_ip="10.0.0.9"),
            ],
        )
    )
    batch = [
        make_delivery(n, log_id, NOON, NOON, None)
        for n, log_id in enumerate([1, 2, 6, 12])
    ]
    # The superseded, timestamp-only and null documents are synthetic test cases.
    batch += [
        make_delivery(7, 1, minutes_after_noon(-1), minutes_after_noon(20), "/"),
        (8, 10, NOON, None),
    ]
    batch += [(9, 11, NOON, json.dumps({"@timestamp": NOON.isoformat()}))]
    for deliveries in (batch * 2, []):
        store.ingest(make_df(spark, deliveries, "log_deliveries"))
    actual_df = store.read().select(*WINDOW_KEY, "total_requests", "distinct_urls")
    recomputed_df = behavior_windows(store.logs.table.read(), world.sites())
    assert_same_rows(actual_df, recomputed_df.select(actual_df.columns))
    assert collect_sorted(actual_df, "client_ip", "window_start", "total_requests") == [
        ("10.0.0.1", NOON, 5),
        ("10.0.0.1", minutes_after_noon(5), 2),
        ("10.0.0.9", NOON, 1),
    ]


def test_window_merge_reads_logs_and_stored_partial_aggregates_once(
    spark, tmp_path, monkeypatch, either_plan
):
    def make_batch_df(log_ids):
        return make_logs_df(spark, [make_log(n, url_path=f"/{n}") for n in log_ids])

    store = WindowStore(spark, str(tmp_path))
    aggregate_read_counters = []
    original_read_folders = Table.read_folders
    store.merge(make_batch_df(range(70)), Batch("test", 1))

    def spy_read_folders(table, folders):
        df = original_read_folders(table, folders)
        if table.root.endswith("/tallies"):
            df, rows_read = with_read_counter(df)
            aggregate_read_counters.append(rows_read)
        return df

    monkeypatch.setattr(Table, "read_folders", spy_read_folders)
    late_df, log_rows_read = with_read_counter(make_batch_df(range(50, 200)))
    store.merge(late_df, Batch("test", 2))
    assert log_rows_read.value == 150
    assert sorted(counter.value for counter in aggregate_read_counters) == [70, 2 * 150]
    assert collect_sorted(
        store.read(), "distinct_urls", "total_requests", "last_batch"
    ) == [(200, 220, 2)]


def test_window_merge_handles_empty_batches_and_edge_case_logs(
    spark, tmp_path, either_plan
):
    invalid_logs = [
        make_log(1, None),
        make_log(2, client_ip=None),
        make_log(3, host_names=None),
    ]
    initial_logs = [
        make_log(4),
        make_log(4),
        make_log(5, client_ip=""),
        make_log(6, minutes_after_noon(days=-1), url_path=None),
    ]
    late_logs = [
        make_log(4),
        make_log(7, host_names=[None, "a.test", "a.test", "b.test"], request_bytes=3),
    ]
    batches = [[], invalid_logs, initial_logs, [], late_logs + invalid_logs]
    store = WindowStore(spark, str(tmp_path))
    for batch_no, batch in enumerate(batches):
        store.merge(make_logs_df(spark, batch), Batch("test", batch_no))
    recomputed_df = behavior_windows(make_logs_df(spark, initial_logs + late_logs))
    assert_same_rows(store.read().drop("last_batch"), recomputed_df)
    assert collect_sorted(store.read(), "total_requests", "last_batch") == [
        (1, 2),
        (1, 2),
        (1, 4),
        (4, 4),
    ]


def make_scanner_requests(first_id, ts, host="a.test"):
    """Build synthetic scanner logs: 404s for 300 distinct paths from one client."""
    scanner_fields = {"client_ip": "10.0.0.2", "host_names": [host], "status_code": 404}
    return [
        make_log(first_id + n, ts, url_path=f"/{n}", **scanner_fields)
        for n in range(300)
    ]


def test_alerts_scan_once_per_detector_and_do_not_rescore_unchanged_windows(
    spark, world, tmp_path, monkeypatch
):
    logs_df, rows_read = with_read_counter(
        make_logs_df(
            spark,
            [
                make_log(1),
                make_log(2, minutes_after_noon(5)),
                make_log(3, minutes_after_noon(5), minutes_after_noon(60)),
            ],
        )
    )
    scored_windows = []

    def spy_anomaly_flag(windows_df, model):
        scored_windows.append(
            collect_sorted(windows_df, "window_start", "total_requests")
        )
        return with_anomaly_flag(windows_df, model)

    monkeypatch.setattr(Inputs, "logs", lambda _: logs_df)
    monkeypatch.setattr(alerts, "with_anomaly_flag", spy_anomaly_flag)
    cutoffs = [minutes_after_noon(30), minutes_after_noon(90)]
    detectors = ["traversal", "recon", "vps"]
    alerts.queue_alerts(world, f"{tmp_path}/out", cutoffs, detectors)
    assert rows_read.value == 3 * len(cutoffs) * len(detectors)
    assert scored_windows == [
        [(NOON, 1), (minutes_after_noon(5), 1)],
        [(minutes_after_noon(5), 2)],
    ]


def test_resumed_batch_queues_alerts_and_reevaluates_its_days_against_new_sites(
    world, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    edge_case_logs = [
        make_log(1, None),
        make_log(2, client_ip=None),
        *[make_log(3, host_names=None)] * 2,
    ]
    add_file(
        tmp_path,
        "waf_logs",
        [
            *edge_case_logs,
            *make_scanner_requests(1000, NOON, "b.test"),
            *make_scanner_requests(2000, minutes_after_noon(60)),
        ],
    )
    output_dir = f"{tmp_path}/out"
    detectors = ["recon", "vps"]
    assert alerts.queue_alerts(
        world, output_dir, [minutes_after_noon(30)], detectors
    ).rows.isEmpty()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Outbox, "add_findings", raise_interrupted)
        alerts.queue_alerts(
            world,
            output_dir,
            [minutes_after_noon(30), minutes_after_noon(90)],
            detectors,
        )

    add_file(tmp_path, "admin_pages", [make_site_page(2, "b.test", url="p2")])
    alerts_df, _ = alerts.queue_alerts(
        world,
        output_dir,
        [minutes_after_noon(30), minutes_after_noon(90), minutes_after_noon(120)],
        detectors,
    )
    assert collect_sorted(
        alerts_df, "anomaly", "host_name", "window_start", "batch_no"
    ) == [
        ("reconnaissance", "a.test", minutes_after_noon(60), 2),
        ("reconnaissance", "b.test", NOON, 2),
        ("vps", "a.test", minutes_after_noon(60), 2),
    ]
