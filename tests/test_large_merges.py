"""Tests that key sets that scale with batch size are joined exactly, without being broadcast."""

import pytest

from tests.builders import make_df, make_log, make_logs_df, collect_sorted
from wafsift.operators import lookup
from wafsift.operators.alerts import TRAVERSAL_ALERT, pack_payloads, traversal_findings
from wafsift.operators.upsert import ChangedKeys
from wafsift.stores import outbox


def count_broadcast_rows(df):
    """Execute `df` and return the number of rows broadcast by its physical plan."""

    def count_in_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        if node.nodeName() == "BroadcastExchange":
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def test_large_batch_keys_are_not_broadcast(spark):
    df = spark.range(200_000).selectExpr("id", "sha2(string(id), 512) AS key")
    changed_keys = ChangedKeys(df.filter("id < 80000").select("key"), None)
    matched_df = changed_keys.among(df.filter("id >= 79000"))
    assert count_broadcast_rows(matched_df) < 11_000
    assert matched_df.columns == ["id", "key"]
    assert collect_sorted(matched_df, "id") == [(n,) for n in range(79_000, 80_000)]


@pytest.mark.parametrize("many_per_key", [False, True])
def test_changed_keys_follow_semi_join_semantics(spark, either_plan, many_per_key):
    keys_df = make_df(
        spark, [(1, "a"), (-2, ""), (None, "a"), (3, None)], "n bigint, name string"
    )
    matching_rows = [("", -2), ("a", 1), ("a", 1)]
    df = make_df(
        spark, [*matching_rows, ("b", 1), ("a", None), (None, 3)], "name string, n int"
    )
    assert (
        collect_sorted(ChangedKeys(keys_df, None).among(df, many_per_key))
        == matching_rows
    )


def test_bloom_filter_drops_most_unmatched_rows(spark):
    filtered_df = lookup.KeyBloomFilter(spark.range(1000), 1000).keep(
        spark.range(21_000)
    )
    assert (
        filtered_df.filter("id < 1000").count() == 1000
        and filtered_df.filter("id >= 1000").count() < 1200
    )


def test_saturated_bloom_filter_is_capped_and_has_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "_MOST_WORDS", 4)
    filtered_df = lookup.KeyBloomFilter(spark.range(1000), 1000).keep(spark.range(1000))
    assert (count_broadcast_rows(filtered_df), filtered_df.count()) == (4, 1000)


def test_existing_alert_ids_are_not_broadcast(spark, tmp_path, monkeypatch):
    recorded_counts = []

    def pack_payloads_spy(findings, kind):
        recorded_counts.append((count_broadcast_rows(findings), findings.count()))
        return pack_payloads(findings, kind)

    monkeypatch.setattr(outbox, "pack_payloads", pack_payloads_spy)
    for size in (50, 60):
        # These attack logs are synthetic test data.
        findings_df = traversal_findings(
            make_logs_df(spark, [make_log(n, url_path="/../") for n in range(size)])
        )
        outbox.Outbox(spark, str(tmp_path)).add_findings(
            [(TRAVERSAL_ALERT, findings_df)]
        )
    assert recorded_counts == [(0, 50), (0, 10)]
