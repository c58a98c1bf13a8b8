import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df, collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, min_non_null
from wafsift.llm import near_duplicates as module
from wafsift.llm.components import connected_components
from wafsift.llm.minhash import (
    generate_probe_orders,
    build_shingle_sets,
    compute_signatures,
)
from wafsift.llm.near_duplicates import (
    SimilarityParameters,
    drop_near_duplicates,
    find_near_duplicates,
)


def words(prefix, start, end):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def make_edited_text(prefix, seed, n_edits):
    edit_positions = random.Random(seed).sample(range(120), n_edits)
    return " ".join(
        f"edit{seed}" if n in edit_positions else f"{prefix}{n}" for n in range(120)
    )


TEXTS = [
    *(words("chain", 8 * n, 8 * n + 100) for n in range(12)),
    *(words("border", 0, n) for n in (83, 103)),
    *(words("under", 0, n) for n in (82, 103)),
    *(make_edited_text("family", seed, 1 + seed % 5) for seed in range(80)),
    *(
        f"{words('passage', 0, 100)} {words(f'own{n}_', 0, 6 + n % 40)}"
        for n in range(120)
    ),
    *["one Two", "ONE\ttwo", "one two three", "É", "é", "a a a a", "a a a a a a"],
    *["a text that many rows have"] * 300,
]
ROWS = [*zip(random.Random(0).sample(range(5000), len(TEXTS)), TEXTS), *EDGE_CASE_ROWS]


def brute_force_near_duplicates(rows, shingle_words):
    """Return (doc_id, n_shingles, component_id, kept, component label) for each row."""

    def build_shingles(text):
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_words + 1, 1)) if tokens else ()
        return {tuple(tokens[start : start + shingle_words]) for start in starts}

    sets, labels = [build_shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(sets[a] & sets[b]) if labels[a] != labels[b] else 0
        if n_shared and 100 * n_shared >= 80 * (len(sets[a]) + len(sets[b]) - n_shared):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_ids = {
        c: min_non_null(r[0] for r, label in zip(rows, labels) if label == c)
        for c in labels
    }
    return [
        (i, len(s), min_ids[c], i == min_ids[c], c)
        for (i, _), s, c in zip(rows, sets, labels)
    ]


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_signature_match_rate_approximates_jaccard_similarity(size):
    texts = [
        words(f"pair{n}_", 0, end) for n in range(50) for end in (size * 4 // 5, size)
    ]
    sigs = compute_signatures(
        *build_shingle_sets(pa.array(texts), 1), generate_probe_orders(160)
    )
    assert sigs.all() and np.mean(sigs[::2] == sigs[1::2]) == pytest.approx(
        0.8, abs=0.02
    )


def test_connected_components_handles_long_paths_and_large_stars(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [*pairwise(path), *((5000, n) for n in range(1000, 2000)), (7, 7)]
    components_df = connected_components(make_df(spark, edges, "a long, b long"))
    expected = [
        *((n, 0) for n in range(40)),
        *((n, 1000) for n in [*range(1000, 2000), 5000]),
    ]
    assert collect_sorted(components_df) == expected


def test_components_match_brute_force(spark):
    result_df = find_near_duplicates(
        documents(spark, ROWS), SimilarityParameters(shingle_words=4)
    )
    assert collect_sorted(result_df) == sort_rows(
        row[:4] for row in brute_force_near_duplicates(ROWS, 4)
    )


def test_drops_all_near_duplicates_in_single_bucket_with_dissimilar_centre(
    spark, monkeypatch
):
    monkeypatch.setattr(
        module, "band_keys", lambda sigs, _: np.zeros((len(sigs), 1), np.int64)
    )
    docs_df = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    rows = collect_sorted(deduped_df)
    min_ids = {row[4]: row[2] for row in brute_force_near_duplicates(ROWS, 5)}
    assert deduped_df.columns == docs_df.columns and set(rows) <= set(
        collect_sorted(docs_df)
    )
    assert [row[:1] for row in rows] == sort_rows(
        (min_id,) for min_id in min_ids.values()
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
