"""Test encoding, decoding and token counts against tiktoken and Hugging Face tokenizers."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from wafsift.llm import bpe, queries
from wafsift.llm.token_counts import (
    TOKEN_ASSIGNMENT_RULES,
    count_field_tokens,
    count_section_tokens,
)
from wafsift.llm.vocabulary import Vocabulary

ROWS = [
    (n, generate_text(n, 40 * n).replace(". ", ".\n")) for n in range(30)
] + EDGE_CASE_ROWS


@settings(deadline=None, max_examples=300)
@given(word=st.text("aetnrsé漢", min_size=1, max_size=60))
def test_word_encoding_matches_tiktoken(vocabulary, by_ranks, word):
    assert vocabulary.encode_word(word.encode()) == by_ranks.encode_ordinary(word)


def test_tokenizer_and_rank_files_load_same_vocabulary(vocabulary, tokenizer_dir):
    assert vocabulary == Vocabulary.from_rank_file(tokenizer_dir / queries.RANK_FILE)
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_tokenizer_file(tokenizer_dir / "word_bpe_49k.json")


@pytest.mark.parametrize("size", [499_990, 1_100_000])
def test_encodes_long_whitespace_runs(vocabulary, tokenizer, size):
    text = "a" + "\n" * size + "b"
    assert vocabulary.text_encoder()(text).tolist() == tokenizer.encode(text).ids


@pytest.mark.parametrize("block_bytes", [1, 1 << 24])
def test_encode_decode_round_trip(spark, vocabulary, by_ranks, block_bytes):
    encoded_df = bpe.encode(documents(spark, ROWS), vocabulary, block_bytes)
    texts = [(doc_id, text or "") for doc_id, text in ROWS]
    expected = [
        (doc_id, by_ranks.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert collect_sorted(bpe.decode(encoded_df, vocabulary)) == sort_rows(expected)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [[64, 65], [], None, [64, None], [-1], [10**6]]
    decoded_df = bpe.decode(
        make_df(spark, enumerate(id_lists), "n int, ids array<int>"), vocabulary
    )
    assert [row[2] for row in collect_sorted(decoded_df)] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_round_trip_report_hashes_token_ids_and_bytes(spark, small_data, by_ranks):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in queries.read_table(spark, small_data, "documents").collect():
        ids = by_ranks.encode_ordinary(row.text)
        expected.append(
            (
                row.doc_id,
                len(ids),
                hash_text(" ".join(map(str, ids))),
                hash_text(row.text),
            )
        )
    assert collect_sorted(queries.bpe_round_trip(spark, small_data)) == sort_rows(
        expected
    )


def count_tokens_by_offsets(tokenizer, doc_id, text, sections, rule):
    offsets = tokenizer.encode(text).offsets
    for section_idx, (name, start, end) in enumerate(sections):
        section_offsets = [
            (a, b)
            for a, b in offsets
            if start <= TOKEN_ASSIGNMENT_RULES[rule](a, b - 1) < end
        ]
        n_crossing = sum(a < start or b > end for a, b in section_offsets)
        yield doc_id, section_idx, name, start, end, len(
            section_offsets
        ), n_crossing, len(offsets)


def test_line_token_counts_match_tokenizer_offsets(spark, vocabulary, tokenizer):
    expected = []
    for doc_id, text in ROWS:
        lines = [
            ("line", *line.span()) for line in re.finditer(r".*\n|.+|\A\Z", text or "")
        ]
        expected += count_tokens_by_offsets(
            tokenizer, doc_id, text or "", lines, "middle"
        )
    assert collect_sorted(
        count_section_tokens(documents(spark, ROWS), vocabulary)
    ) == sort_rows(expected)


@pytest.mark.parametrize("rule", TOKEN_ASSIGNMENT_RULES)
def test_boundary_crossing_tokens_follow_assignment_rule(
    spark, vocabulary, tokenizer, rule
):
    text = "é😀 understanding information"
    sections = [
        ("a", 0, 5),
        ("b", 5, 25),
        ("c", 25, 99),
        ("inner", 8, 9),
        ("all", None, None),
    ]
    sections += [("backwards", 9, 3), ("before", -5, 1)]
    clipped = [*sections[:2], ("c", 25, 28), sections[3], ("all", 0, 28)]
    clipped += [("backwards", 9, 9), ("before", 0, 1)]
    schema = (
        "doc_id long, text string, s array<struct<name: string, start: int, end: int>>"
    )
    docs = make_df(
        spark, [(0, "first", []), (1, text, sections), (2, "last", None)], schema
    ).coalesce(1)
    counts = collect_sorted(count_section_tokens(docs, vocabulary, F.col("s"), rule))
    assert counts == list(count_tokens_by_offsets(tokenizer, 1, text, clipped, rule))
    assert sum(row[5] for row in counts[:3]) == counts[0][7]


def test_fields_are_concatenated_before_encoding(spark, vocabulary):
    rows = [(1, "inform", "ation"), (2, None, "x")]
    records_df = make_df(spark, rows, "doc_id long, a string, b string")
    counts_df = count_field_tokens(records_df, ["a", "b"], vocabulary, separator="")
    assert collect_sorted(counts_df, "doc_id", "name", "n_tokens", "n_crossing") == [
        (1, "a", 1, 1),
        (1, "b", 0, 0),
        (2, "a", 0, 0),
        (2, "b", 1, 0),
    ]


def test_empty_input_returns_no_tokens(spark, vocabulary):
    empty_df = documents(spark, [])
    assert bpe.decode(bpe.encode(empty_df, vocabulary), vocabulary).collect() == []
    assert count_section_tokens(empty_df, vocabulary).collect() == []
