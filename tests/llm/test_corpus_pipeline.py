"""End-to-end tests for the corpus pipeline. The password used here is fake."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from wafsift.sources.workspace import stage_as_parquet


def test_each_stage_produces_expected_output(spark, tokenizer):
    original = generate_text(1, 1500)
    other = generate_text(2, 50)
    rows = [
        (1, original, "xx"),
        (2, original.replace(" ", "\n"), "xx"),
        (3, f"{original} bake", "xx"),
        (4, f"{other} password=madeup123", None),
        (4, f"{other} password=madeup123", None),
        (None, generate_text(3, 50), "xx"),
        (5, "123 456", "xx"),
        (6, "qqq zzz www", None),
        *EDGE_CASE_ROWS[:3],
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = stage_as_parquet(stage(spark, docs, ""))
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted(docs, "doc_id")]
        )
        assert docs.dtypes == input_dtypes
    assert doc_ids_by_stage == [
        [None, 1, 2, 3, 4, 4],
        [None, 1, 3, 4],
        [None, 1, 4],
        [None, 1, 4],
    ]
    assert docs.filter("n_chars != length(text)").isEmpty()

    token_ids = defaultdict(list)
    for piece in (
        corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, "")
        .orderBy("piece")
        .collect()
    ):
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    texts = {None: generate_text(3, 50), 1: original, 4: f"{other} password=[REDACTED]"}
    assert token_ids == {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in texts.items()
    }


def test_empty_input_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
