"""Tests that skew-handling operators return the same rows as naive implementations."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    minutes_after_noon,
    make_df,
    make_log,
    make_logs_df,
    collect_sorted,
)
from wafsift.operators.anomalies import flagged_top_scores
from wafsift.operators.intervals import IntervalIndex, Timeline
from wafsift.operators.lookup import Lookup
from wafsift.operators.ordering import earliest_log, with_next_value, with_running_total
from wafsift.operators.percentiles import exact_percentile, flag_top_scores
from wafsift.operators.sampling import draw_sample, stratified_split
from wafsift.session import STREAM_SALTS
from wafsift.streaming.runner import append_to_parquet


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows in 10 partitions, half with key 0 and some with a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 != 0 THEN id % 50 END AS key"
    return spark.range(0, 3000, 1, 10).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, either_plan, how):
    lookup_df = make_df(
        spark,
        [(0, "a"), (0, "b"), (7, "c"), (None, "d"), (99, "e")],
        "key bigint, v string",
    )
    joined_df = Lookup(lookup_df).join(skewed, ["key"], how)
    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(lookup_df, "key", how), *joined_df.columns
    )


def test_large_lookup_uses_shuffle_join_and_salts_hot_key(spark, skewed, as_if_large):
    lookup = Lookup(spark.range(50).selectExpr("id AS key", "id AS v"))
    assert not lookup.is_small
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_rows = (
            lookup.join(skewed, ["key"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(Counter(row.task for row in joined_rows if row.key == 0).values()) <= 750


def test_earliest_log_sorts_null_timestamps_last_and_breaks_ties_by_id(spark):
    logs = [
        make_log(1, None),
        make_log(3, minutes_after_noon(0)),
        make_log(2, minutes_after_noon(0), country=None),
        make_log(4, minutes_after_noon(1), country="DE"),
    ]
    logs += [make_log(6, None, client_ip=None), make_log(5, None, client_ip=None)]
    earliest_df = earliest_log(make_logs_df(spark, logs), ["client_ip"])
    assert collect_sorted(earliest_df, "log_id", "country") == [(2, None), (5, None)]


def test_running_total_and_next_value_span_partition_boundaries(skewed, either_plan):
    df = skewed.filter("key IS NOT NULL")
    actual_df = with_next_value(
        with_running_total(df, ["key"], ["id"], F.col("id"), "sum"),
        ["key"],
        "id",
        "next",
    )
    ids_by_key = {}
    for key, row_id in collect_sorted(df, "key", "id"):
        ids_by_key.setdefault(key, []).append(row_id)
    expected = [
        row
        for ids in ids_by_key.values()
        for row in zip(ids, accumulate(ids), [*ids[1:], None])
    ]
    assert collect_sorted(actual_df, "id", "sum", "next") == sorted(expected)


@pytest.mark.parametrize("share", [0.5, 0.99])
def test_exact_percentile_matches_numpy(spark, either_plan, share):
    rng = np.random.default_rng(5)
    groups = {
        "heavy tail": rng.pareto(0.7, 30_000),
        "mostly equal": np.where(
            rng.random(20_000) < 0.995, 1.0, rng.random(20_000) * 2
        ),
        "just sketched": rng.normal(size=10_002),
        "pair": np.array([1.0, 3.0]),
        "single": np.array([0.1]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    df = make_df(
        spark, [*rows, ("pair", None)], "name string, value double"
    ).repartition(5)
    actual = dict(exact_percentile(df, "value", share, ["name"]).collect())
    assert actual == pytest.approx(
        {n: np.quantile(v, share) for n, v in groups.items()}, rel=1e-10
    )
    overall = exact_percentile(df, "value", share).first().threshold
    assert overall == pytest.approx(
        np.quantile([value for _, value in rows], share), rel=1e-10
    )


def test_only_scores_strictly_above_the_percentile_are_flagged(spark, either_plan):
    rows = (
        [("ramp", float(n)) for n in range(101)] + [("flat", 0.1)] * 7 + [("lone", 9.0)]
    )
    scores_df = make_df(spark, rows, "run string, anomaly_score double")
    assert collect_sorted(flag_top_scores(scores_df, ["run"]).filter("is_anomaly")) == [
        ("ramp", 100, 99, True)
    ]
    assert flag_top_scores(scores_df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "scores",
    [
        [],
        [3],
        [1] * 30,
        range(10),
        range(101),
        range(450),
        range(3000),
        [*range(1981), *[5000] * 20],
        [*range(1980), *[5000] * 21],
        [*range(300), *[500] * 40, 600, 600],
    ],
)
def test_top_scores_are_flagged_against_global_percentile(spark, scores):
    rows = [
        (f"{n:04}", "a.test", minutes_after_noon(0), float(score))
        for n, score in enumerate(scores)
    ]
    schema = "client_ip string, host_name string, window_start timestamp_ntz, anomaly_score double"
    top_ranked = enumerate(sorted(rows, key=lambda row: -row[3])[:10], 1)
    expected = [
        (*row, rank, row[3] > np.quantile(scores, 0.99)) for rank, row in top_ranked
    ]
    actual_df = flagged_top_scores(make_df(spark, rows, schema).repartition(5))
    assert collect_sorted(actual_df) == sorted(expected)


def test_streaming_join_with_large_lookup_uses_configured_salt_count(
    request, spark, skewed, as_if_large, tmp_path
):
    request.addfinalizer(lambda: spark.conf.unset(STREAM_SALTS))
    skewed.write.parquet(f"{tmp_path}/source")
    stream_df = spark.readStream.schema(skewed.schema).parquet(f"{tmp_path}/source")
    names_df = spark.range(40).selectExpr("id AS key", "string(id) AS name")
    lookup = Lookup(names_df)
    spark.conf.set(STREAM_SALTS, "3")
    joined_df = append_to_parquet(
        lookup.join(stream_df, ["key"], "left"), f"{tmp_path}/joined"
    ).wait()
    assert collect_sorted(joined_df, "id", "name") == collect_sorted(
        skewed.join(names_df, "key", "left"), "id", "name"
    )
    spark.conf.set(STREAM_SALTS, "0")
    with pytest.raises(ValueError, match="positive"):
        lookup.join(stream_df, ["key"])


def test_stratified_split_has_exact_sizes_and_is_independent_of_partitioning(
    spark, either_plan
):
    class_sizes = {"common": 4003, "rare": 13, "three": 3, "two": 2}
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    df = make_df(spark, list(enumerate(labels)), "id bigint, label string")
    actual = collect_sorted(stratified_split(df.repartition(17), ["id"], "label"))
    assert actual == collect_sorted(stratified_split(df.coalesce(1), ["id"], "label"))
    counts = Counter((label, split, fold) for _, label, split, fold in actual)
    for label, size in class_sizes.items():
        fold_sizes = [counts[label, "train", fold] for fold in range(3)]
        assert counts[label, "test", None] == round(size / 5) == size - sum(fold_sizes)
        assert max(fold_sizes) - min(fold_sizes) <= 1
    test_counts_by_id_range = Counter(
        n // 1000 for n, _, split, _ in actual if split == "test" and n < 4000
    )
    assert all(160 <= count <= 240 for count in test_counts_by_id_range.values())


@pytest.mark.parametrize(("size", "sampled"), [(0, 0), (1, 1), (30, 3), (2507, 251)])
def test_draw_sample_selects_ten_percent_with_one_row_minimum(spark, size, sampled):
    rows = draw_sample(spark.range(size), ["id"]).collect()
    fold_sizes = Counter(row.fold for row in rows if row.in_sample)
    assert (len(rows), fold_sizes.total()) == (size, sampled)
    assert all(
        sampled // 3 <= fold_sizes[fold] <= sampled // 3 + 1 for fold in range(3)
    )


def test_range_join_matches_brute_force_for_any_interval_length(spark, either_plan):
    rng = random.Random(6)
    starts = [rng.randrange(200) for _ in range(40)]
    intervals = {
        (
            minutes_after_noon(start),
            minutes_after_noon(start + rng.choice([0, 1, 10, 10, 90])),
        )
        for start in starts
    }
    intervals.add((minutes_after_noon(days=-365 * 1000), minutes_after_noon(3)))
    intervals_df = make_df(spark, intervals, "start timestamp_ntz, `end` timestamp_ntz")
    timestamps = [
        None,
        *(minutes_after_noon(rng.randrange(-20, 640) / 2) for _ in range(200)),
        *[minutes_after_noon(50)] * 200,
    ]
    logs_df = make_logs_df(spark, [make_log(n, ts) for n, ts in enumerate(timestamps)])
    expected = sorted(
        (n, *bounds)
        for n, ts in enumerate(timestamps)
        for bounds in intervals
        if ts and bounds[0] <= ts < bounds[1]
    )

    joined_df = IntervalIndex(intervals_df).join(logs_df, F.col("ts"))
    assert collect_sorted(joined_df, "log_id", "start", "end") == expected
    timeline = Timeline(intervals_df)
    assert (
        collect_sorted(
            timeline.spread(timeline.locate(logs_df)), "log_id", "start", "end"
        )
        == expected
    )
