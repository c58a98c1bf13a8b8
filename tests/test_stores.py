"""Tests that stores reach the same state when batches are reordered, replayed or interrupted."""

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NOON,
    minutes_after_noon,
    make_delivery,
    make_df,
    make_log,
    make_logs_df,
    make_site_page,
    collect_sorted,
)
from tests.comparing import assert_same_rows
from wafsift.operators.behavior import behavior_windows, explode_hosts
from wafsift.operators.networks import HostingIndex
from wafsift.operators.time_ranges import VPS_DETECTION
from wafsift.operators.upsert import ChangedKeys
from wafsift.sources.readers import flatten_logs, read_logs
from wafsift.sources.tables import Batch, Table
from wafsift.stores.clients import ClientRegistry
from wafsift.stores.logs import LogStore
from wafsift.stores.sites import SiteRegistry, SiteSummaries
from wafsift.stores.windows import IncrementalWindowStore, WindowStore


def test_ingest_keeps_latest_delivery_regardless_of_order(spark, tmp_path):
    store = LogStore(spark, str(tmp_path))
    store.import_logs(
        make_logs_df(
            spark,
            [
                make_log(1, None),
                make_log(2, ingested_at=minutes_after_noon(days=9)),
                make_log(3, None),
            ],
        )
    )
    newer_batch = [
        make_delivery(
            11, 2, minutes_after_noon(2), minutes_after_noon(days=1), "/newest"
        ),
        make_delivery(13, 4, minutes_after_noon(1), NOON, "/tie won"),
    ]
    older_batch = [
        make_delivery(14, 2, minutes_after_noon(1), NOON, "/older"),
        make_delivery(12, 4, minutes_after_noon(1), NOON, "/tie lost"),
    ]
    older_batch += [
        make_delivery(15, 3, NOON, NOON, None),
        (16, 1, minutes_after_noon(9), "{"),
        (16, 1, minutes_after_noon(9), "{"),
    ]
    for batch in (newer_batch, older_batch, older_batch):
        store.ingest(make_df(spark, batch, "log_deliveries"))
    assert collect_sorted(
        store.with_actions(), "log_id", "action", "delivery_id", "ts", "url_path"
    ) == [
        (1, "kept", None, None, "/"),
        (2, "updated", 11, minutes_after_noon(days=1), "/newest"),
        (3, "updated", 15, NOON, None),
        (4, "inserted", 13, NOON, "/tie won"),
    ]
    assert collect_sorted(store.quarantine.read()) == [
        (16, 1, minutes_after_noon(9), "bad_json", "{")
    ]
    windows_df = behavior_windows(read_logs(spark, f"{tmp_path}/logs"))
    assert collect_sorted(windows_df, "host_name", "total_requests") == [
        ("a.test", 1),
        ("a.test", 2),
        ("b.test", 1),
        ("b.test", 2),
    ]


def count_scanned_rows(df):
    """Execute `df` and return the number of rows output by its Parquet scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def make_populated_store(spark, root, n_days):
    """Build a store from unsorted logs, 250,000 per day, ending on the date of `NOON`."""
    ids_df = spark.range(250_000 * n_days, numPartitions=4).sortWithinPartitions(
        F.hash("id")
    )
    logs_df = ids_df.selectExpr(
        "id AS log_id",
        "TIMESTAMP_NTZ '2025-06-12 23:59:59' - id * INTERVAL '0.3455' SECOND AS ts",
    ).unionByName(make_df(spark, [], "waf_logs"), allowMissingColumns=True)
    store = LogStore(spark, str(root))
    store.import_logs(flatten_logs(logs_df))
    return store


def test_small_merge_and_job_io_is_independent_of_store_size(spark, tmp_path):
    def get_stored_bytes(root):
        return sum(path.stat().st_size for path in root.rglob("*.parquet"))

    costs = []
    for n_days in (1, 10):
        root = tmp_path / str(n_days)
        store = make_populated_store(spark, root, n_days)
        corrections = [
            make_delivery(n, n, NOON, NOON, "/corrected") for n in (7, 200_000, 10**9)
        ]
        batch_df = make_df(spark, corrections, "log_deliveries")
        bytes_before = get_stored_bytes(root)
        changed_keys = ChangedKeys(batch_df.select("log_id"), None, "log_id")
        merge_rows_scanned = count_scanned_rows(changed_keys.near(store.table))
        job_rows_scanned = count_scanned_rows(
            VPS_DETECTION.select(store.table.read(), NOON).select("log_id")
        )
        store.ingest(batch_df)
        costs.append(
            (
                merge_rows_scanned,
                job_rows_scanned,
                get_stored_bytes(root) - bytes_before,
            )
        )
        assert store.table.read().count() == 250_000 * n_days + 1
    assert costs[1] == pytest.approx(costs[0], rel=0.05) and max(costs[0]) < 50_000


def test_window_merge_recovers_from_failure_between_table_commits(
    spark, inputs, tmp_path, monkeypatch
):
    logs_df = inputs.logs()
    store = WindowStore(spark, str(tmp_path))
    original_commit = Table.commit

    def merge_batch(batch_no):
        store.merge(
            logs_df.filter(F.pmod(F.hash("log_id"), 2) == batch_no),
            Batch("test", batch_no),
        )

    def fail_on_windows_commit(table, *args, **kwargs):
        if table.root.endswith("/windows"):
            raise InterruptedError
        original_commit(table, *args, **kwargs)

    for batch_no in (1, 0):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "commit", fail_on_windows_commit)
            merge_batch(batch_no)
        merge_batch(batch_no)
    merge_batch(1)
    assert_same_rows(store.read().drop("last_batch"), behavior_windows(logs_df))


def test_aggregation_distributes_batches_and_skewed_windows_across_tasks(
    spark, tmp_path, as_if_large
):
    key_columns = ["client", "window_start"]
    max_partition_sizes = []

    def summarize(partial_aggregates_df):
        partition_sizes_df = (
            partial_aggregates_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        max_partition_sizes.append(
            max(count for _, count in partition_sizes_df.collect())
        )
        return partial_aggregates_df.groupBy(*key_columns).agg(
            F.count_distinct("path").alias("paths"), F.count("*").alias("tallies")
        )

    store = IncrementalWindowStore(spark, str(tmp_path), key_columns, summarize)
    for batch_no, batch_size in enumerate([1000, 3000]):
        partial_aggregates_df = spark.range(batch_size, numPartitions=1).selectExpr(
            "if(id % 2 = 0, 0, id) AS client",
            "TIMESTAMP_NTZ '2025-06-12 12:00:00' AS window_start",
            "id AS path",
        )
        store.merge(partial_aggregates_df, Batch("test", batch_no))
    other_client_rows = [
        (client, 1, 2 if client < 1000 else 1) for client in range(1, 3000, 2)
    ]
    assert collect_sorted(store.table.read(), "client", "paths", "tallies") == [
        (0, 1500, 2000),
        *other_client_rows,
    ]
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) <= 150


def test_late_log_does_not_overwrite_newer_user(spark, tmp_path):
    hosting_index = HostingIndex(
        make_df(spark, [("10.0.0.0/8", 1, "Racks Ltd")], "asn_networks"),
        make_df(spark, [("racks",)], "vps_providers"),
    )
    initial_logs = [
        make_log(2, minutes_after_noon(5), referrer="cid=new"),
        make_log(1, minutes_after_noon(5), referrer="cid=tie"),
        make_log(3, minutes_after_noon(6)),
    ]
    late_logs = [
        make_log(4, minutes_after_noon(1), referrer="cid=old"),
        make_log(5, None),
        make_log(6, client_ip=""),
        make_log(7, client_ip="x"),
    ]
    registry = ClientRegistry(spark, str(tmp_path))
    for batch_no, batch in [(1, initial_logs), (2, late_logs), (2, late_logs)]:
        registry.merge(
            make_logs_df(spark, batch), hosting_index, Batch("test", batch_no)
        )
    assert collect_sorted(registry.read()) == [
        (
            "10.0.0.1",
            minutes_after_noon(1),
            minutes_after_noon(6),
            4,
            "new",
            True,
            "Racks Ltd",
        ),
        ("x", NOON, NOON, 1, None, False, None),
    ]


def test_site_is_deactivated_only_by_later_successful_fetch(spark, tmp_path):
    earlier_pages = [
        make_site_page(1, "gone", "moved", "moved"),
        make_site_page(2, "stays", url="p2"),
        make_site_page(3, "gone", fetched_at=minutes_after_noon(9)),
    ]
    later_pages = [
        make_site_page(4, fetched_at=minutes_after_noon(9)),
        make_site_page(5, url="p2", fetched_at=minutes_after_noon(9), status=503),
        make_site_page(6, "moved", url="p3"),
    ]
    registry = SiteRegistry(spark, str(tmp_path))
    for batch_no, batch in [(2, later_pages), (1, earlier_pages), (1, earlier_pages)]:
        registry.merge(
            make_df(spark, batch, "admin_page_history"), Batch("test", batch_no)
        )
    assert collect_sorted(
        registry.read(), "domain", "last_seen", "n_fetches", "is_current"
    ) == [
        ("gone", minutes_after_noon(9), 2, False),
        ("moved", NOON, 2, True),
        ("stays", NOON, 1, True),
    ]


def test_summary_rollup_counts_distinct_values_across_days(spark, inputs, tmp_path):
    logs_df = inputs.logs()
    summaries = SiteSummaries(spark, str(tmp_path))
    summaries.summarize(logs_df.filter("log_date != '2025-06-02' OR hour(ts) < 12"))
    summaries.summarize(logs_df, days=["2025-06-02"])
    periods_df = explode_hosts(logs_df.dropna(subset="ts")).selectExpr(
        "*", "explode(array(string(log_date), 'all')) period"
    )
    exact_counts_df = periods_df.groupBy("host_name", "period").agg(
        F.count("*"), *map(F.count_distinct, ["client_ip", "url_path", "user_agent"])
    )
    for actual, expected in zip(
        collect_sorted(summaries.rollup()), collect_sorted(exact_counts_df), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.01)
