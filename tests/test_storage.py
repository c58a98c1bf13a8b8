import csv
import random
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import NOON, make_df, make_log, collect_sorted
from wafsift.operators.time_ranges import TRAVERSAL_DETECTION
from wafsift.operators.upsert import insert_missing, upsert
from wafsift.sources.csv import read_csv, write_csv
from wafsift.sources.files import Journal
from wafsift.sources.readers import read_logs
from wafsift.sources.tables import FOLDER_COLUMN, Batch, Table
from wafsift.sources.workspace import new_folder, shared_folder

MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)
SCHEMA = "key int, day date, value string"


@pytest.fixture
def table(spark, tmp_path):
    stored_table = Table(spark, str(tmp_path / "a table"), day_column="day")
    stored_table.append(
        make_df(spark, [(1, MONDAY, "a"), (2, TUESDAY, "b"), (3, None, "c")], SCHEMA)
    )
    return stored_table


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(7)
    fragments = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "a",
        "é😀",
        "null",
        "#",
        "'",
        "\0",
        "\ufeff",
    ]
    texts = [None, "", "null", '""', "\\N", "x" * 100_000, *fragments]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(3000)]
    timestamps = [None, NOON, datetime(2025, 3, 9, 2, 30, 0, 1), datetime(1, 1, 1)]
    records = [(n, timestamps[n % 4], text) for n, text in enumerate(texts)]
    df = make_df(spark, records, "id bigint, ts timestamp_ntz, text string")
    for name, case_df in {"all": df, "text only": df.select("text").dropna()}.items():
        write_csv(case_df, str(tmp_path / name))
        assert collect_sorted(
            read_csv(spark, str(tmp_path / name), case_df.schema)
        ) == collect_sorted(case_df)

    stdlib_text_by_id = {}
    for path in (tmp_path / "all").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            stdlib_text_by_id |= {
                int(row["id"]): row["text"] for row in csv.DictReader(csv_file)
            }
    assert stdlib_text_by_id == {n: text or "" for n, _, text in records}


def test_partition_overwrite_preserves_other_partitions_and_prior_snapshots(
    spark, table
):
    snapshot_df = table.read()
    tuesday_folders = table.folders(["2025-06-03"])
    replaced_folders = table.folders(["2025-06-02"])
    table.replace(make_df(spark, [(4, MONDAY, "d")], SCHEMA), days=["2025-06-02"])
    assert collect_sorted(Table(spark, table.root).read(), "key") == [(2,), (3,), (4,)]
    assert collect_sorted(snapshot_df, "key") == [(1,), (2,), (3,)]
    assert table.folders(["2025-06-03"]) == tuesday_folders
    assert table.unused_folders() == replaced_folders


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "value", F.when(F.col("key") == 2, F.raise_error("stop")).otherwise("x")
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df, batches=[Batch("job")])
    assert collect_sorted(table.read(), "value") == [("a",), ("b",), ("c",)]
    assert not table.has_applied(Batch("job"))


def test_batch_appends_are_idempotent_in_any_order(spark, tmp_path):
    stored_table = Table(spark, str(tmp_path))
    for batch_no in (2, 0, 2, 1, 0):
        stored_table.append(
            spark.range(batch_no, batch_no + 1), Batch("feed", batch_no)
        )
    stored_table.compact()
    stored_table.append(spark.range(1), Batch("feed", 0))
    assert (collect_sorted(stored_table.read()), len(stored_table.folders())) == (
        [(0,), (1,), (2,)],
        1,
    )
    assert not stored_table.has_applied(
        Batch("feed", 3)
    ) and not stored_table.has_applied(Batch("other", 1))


@pytest.mark.parametrize("layout", [{"day_column": "day"}, {"file_format": "csv"}])
def test_empty_table_preserves_columns(spark, tmp_path, layout):
    stored_table = Table(spark, str(tmp_path), **layout)
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.replace(make_df(spark, [], SCHEMA))
    assert (stored_table.read().columns, stored_table.read().count()) == (
        ["key", "day", "value"],
        0,
    )


def test_upsert_moves_key_across_partitions_without_rewriting_folders(
    spark, table, either_plan
):
    tuesday_folders = table.folders(["2025-06-03"])
    changes_df = make_df(spark, [(3, MONDAY, "moved"), (4, TUESDAY, "new")], SCHEMA)
    upsert(table, changes_df, ["key"], keys_change_day=True)
    assert collect_sorted(table.read(), "key", "value") == [
        (1, "a"),
        (2, "b"),
        (3, "moved"),
        (4, "new"),
    ]
    assert set(tuesday_folders) < set(table.folders(["2025-06-03"]))


def test_repeated_upsert_does_not_rewrite_unchanged_rows(spark, table):
    table.append(make_df(spark, [(5, MONDAY, "settled"), (6, MONDAY, "open")], SCHEMA))
    unchanged_row_folders = []
    for value in ("revised", "revised again"):
        upsert(table, make_df(spark, [(6, MONDAY, value)], SCHEMA), ["key"])
        df = table.read_folders(table.folders())
        unchanged_row_folders += collect_sorted(df.filter("key = 5"), FOLDER_COLUMN)
        assert collect_sorted(df.filter("key = 6"), "value") == [(value,)]
    assert (
        len(unchanged_row_folders) == 2
        and unchanged_row_folders[0] == unchanged_row_folders[1]
    )


def test_compaction_drops_superseded_rows_and_skips_compacted_partitions(spark, table):
    tuesday_folders = table.folders(["2025-06-03"])
    upsert(table, make_df(spark, [(1, MONDAY, "revised")], SCHEMA), ["key"])
    rows_before = collect_sorted(table.read())
    assert table.file_counts()["2025-06-02"] == 2
    assert (table.compact(), table.compact()) == (["2025-06-02"], [])
    assert (
        collect_sorted(table.read()) == rows_before
        and table.folders(["2025-06-03"]) == tuesday_folders
    )
    assert (
        spark.read.parquet(*table.paths()).count() == 3
        and len(table.unused_folders()) == 3
    )


def test_compaction_aborts_on_row_count_mismatch(spark, table, monkeypatch):
    table.append(make_df(spark, [(5, MONDAY, "e")], SCHEMA))
    monkeypatch.setattr(table, "_arrange", lambda df: df.filter("key = 1"))
    with pytest.raises(OSError, match="2 rows"):
        table.compact()
    assert table.read().count() == 4


def test_cleanup_removes_only_folders_written_by_same_instance(spark, table):
    original_folders = table.folders()
    second_writer = Table(spark, table.root)
    for value in "xy":
        second_writer.replace(make_df(spark, [(1, MONDAY, value)], SCHEMA))
    second_writer.drop_own_unused()
    assert table.unused_folders() == original_folders and collect_sorted(
        table.read(), "value"
    ) == [("y",)]


def test_insert_missing_preserves_existing_rows(spark, table):
    insert_missing(
        table, make_df(spark, [(1, MONDAY, "again"), (5, MONDAY, "e")], SCHEMA), ["key"]
    )
    assert collect_sorted(table.read(["2025-06-02"]), "value") == [("a",), ("e",)]


def test_journal_returns_latest_entry(spark, tmp_path):
    for entry in range(11):
        Journal(spark, str(tmp_path)).append(entry)
        assert Journal(spark, str(tmp_path)).latest() == entry


def test_write_fails_on_concurrent_commit(spark, table, monkeypatch):
    original_write = table._write

    def write_with_concurrent_commit(*args):
        Table(spark, table.root).append(make_df(spark, [(4, MONDAY, "rival")], SCHEMA))
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_with_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(make_df(spark, [(5, MONDAY, "overtaken")], SCHEMA))
    assert collect_sorted(table.read(), "key") == [(1,), (2,), (3,), (4,)]


def test_time_range_query_prunes_partitions_and_nested_columns(spark, tmp_path):
    logs_df = make_df(
        spark, [make_log(1), make_log(2, datetime(2025, 6, 11, 5))], "waf_logs"
    )
    dated_df = logs_df.selectExpr("*", "date(ts) log_date")
    dated_df.write.partitionBy("log_date").parquet(f"{tmp_path}/logs")
    next((tmp_path / "logs" / "log_date=2025-06-12").glob("*.parquet")).write_text(
        "unreadable"
    )
    yesterday_df = TRAVERSAL_DETECTION.select(
        read_logs(spark, f"{tmp_path}/logs"), NOON
    )
    referrers_df = yesterday_df.select("log_id", "referrer")
    assert collect_sorted(referrers_df) == [(2, None)]
    plan = referrers_df._jdf.queryExecution().executedPlan().toString()
    assert "http:struct<request:struct<referrer:string>>>" in plan


def test_missing_fields_are_read_as_null(spark, tmp_path):
    sparse_df = make_df(
        spark, [(1, {"ip": "x"})], "log_id bigint, client struct<ip: string>"
    )
    sparse_df.write.parquet(f"{tmp_path}/logs")
    actual_df = read_logs(spark, f"{tmp_path}/logs")
    assert collect_sorted(actual_df, "client_ip", "country", "url_path") == [
        ("x", None, None)
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert new_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
