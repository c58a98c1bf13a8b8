"""Check that each corpus operator returns the same rows when an executor is lost at every step."""

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.losses import ExecutorLossSimulator
from wafsift.llm import queries

REPORTS = [
    queries.perplexity_quality,
    queries.near_duplicate_groups,
    queries.language_predictions,
    queries.toxicity_scores,
    queries.quality_rule_verdicts,
    queries.packed_sequences,
    queries.exact_duplicate_groups,
    queries.secret_findings,
    queries.line_token_counts,
    queries.bpe_round_trip,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def in_many_files(spark, small_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels"):
        df = queries.read_table(spark, small_data, name)
        df.repartition(4).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("report", REPORTS)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, in_many_files, monkeypatch, report
):
    baseline_df = report(spark, in_many_files)
    expected = baseline_df.toArrow()
    simulator = ExecutorLossSimulator(spark)
    write_with_executor_loss = property(
        lambda df: DataFrameWriter(simulator.during(df))
    )
    monkeypatch.setattr(type(baseline_df), "write", write_with_executor_loss)
    assert_same_rows(simulator.during(report(spark, in_many_files)), expected)
    assert simulator.n_files > 0 and expected.num_rows > 0
