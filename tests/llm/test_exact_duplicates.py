from collections import defaultdict

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    min_non_null,
)
from wafsift.llm.exact_duplicates import (
    TRIE_BYTES,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from wafsift.llm.patricia import PatriciaTrie
from wafsift.llm.queries import EXACT_DUPLICATE_GROUPS_SQL

WHITESPACE_VARIANTS = [
    "a b",
    "a\tb",
    "a \r\n b",
    "a\x0b\x0cb",
    "a b ",
    "a b\n",
    " a b",
    "a b",
    "A b",
    "ab",
]
ROWS = [
    *enumerate(WHITESPACE_VARIANTS),
    *((n, generate_text(n % 40, 30)) for n in range(100, 200)),
    *((n, "a text that most rows have") for n in range(1000, 2000)),
    (None, "a b"),
    *EDGE_CASE_ROWS,
]


def run_reference_sql(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return sort_rows(connection.sql(EXACT_DUPLICATE_GROUPS_SQL).fetchall())


@given(
    st.lists(
        st.tuples(
            st.text("ab", max_size=6).map(str.encode), st.none() | st.integers(0, 9)
        )
    ),
    st.integers(0, 8000),
)
def test_trie_retains_or_spills_all_duplicates_of_a_key(rows, max_bytes):
    trie = PatriciaTrie(max_bytes)
    groups = defaultdict(list)
    spilled = [entry for key, doc_id in rows for entry in trie.insert(key, doc_id, 1)]
    in_memory = list(trie.entries())
    for key, doc_id, count in in_memory + spilled:
        groups[key] += [doc_id] * count
    assert not {entry[0] for entry in in_memory} & {entry[0] for entry in spilled}
    assert (
        bool(rows)
        <= len(in_memory)
        == len({entry[0] for entry in in_memory})
        <= max(max_bytes // 512, 1)
    )
    assert set(groups) == {key for key, _ in rows}
    for key, doc_ids in groups.items():
        expected = [doc_id for row_key, doc_id in rows if row_key == key]
        assert (min_non_null(doc_ids), len(doc_ids)) == (
            min_non_null(expected),
            len(expected),
        )


@pytest.mark.parametrize("trie_bytes", [TRIE_BYTES, 3000])
def test_duplicate_groups_match_reference_sql(spark, trie_bytes):
    docs = documents(spark, [row for row in ROWS if len(row[1] or "") < trie_bytes])
    assert collect_sorted(find_exact_duplicates(docs, trie_bytes)) == run_reference_sql(
        docs
    )


def test_keeps_one_unmodified_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    keep_ids = {digest: keep_id for _, keep_id, _, _, digest in run_reference_sql(docs)}
    rows = collect_sorted(deduped_df)
    assert deduped_df.columns == docs.columns and set(rows) <= set(collect_sorted(docs))
    assert [row[:1] for row in rows] == sort_rows(
        (doc_id,) for doc_id in keep_ids.values()
    )


def test_empty_input_returns_no_groups(spark):
    empty_df = documents(spark, [])
    assert (
        find_exact_duplicates(empty_df).collect()
        == drop_exact_duplicates(empty_df).collect()
        == []
    )
