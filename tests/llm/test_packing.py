import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df, collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from wafsift.llm import queries
from wafsift.llm.packing import split_into_pieces, pack
from wafsift.llm.packing_plan import (
    PackingPlan,
    build_linear_groups,
    solve_configuration_lp,
    plan_packing,
)


def count_gapless_sequences(placements, capacity):
    """Return the sequence count, asserting there are no gaps, overlaps or overflows.

    `placements` contains (sequence_id, offset, length) tuples.
    """
    used = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == used[sequence_id] and offset + length <= capacity
        used[sequence_id] += length
    assert sorted(used) == list(range(len(used)))
    return len(used)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40)), st.integers(1, 30))
def test_plan_assigns_each_piece_exactly_once(counts, n_groups):
    plan = plan_packing(counts, 60, 0.1, n_groups)
    ranks, placements = [], []
    for (
        length,
        first_rank,
        n_pieces,
        first_sequence,
        per_sequence,
        offset,
    ) in plan.placements:
        for i in range(n_pieces):
            ranks.append((length, first_rank + i))
            placements.append(
                (
                    first_sequence + i // per_sequence,
                    offset + i % per_sequence * length,
                    length,
                )
            )
    assert sorted(ranks) == [
        (size, n) for size in sorted(counts) for n in range(counts[size])
    ]
    assert count_gapless_sequences(placements, 60) == plan.n_sequences


def test_linear_groups_have_equal_cardinality_and_round_up():
    assert build_linear_groups({9: 1, 8: 3, 5: 2}, 3) == {
        9: {9: 1, 8: 1},
        8: {8: 2},
        5: {5: 2},
    }


def test_configuration_lp_solution_is_optimal():
    sizes = np.array([45, 36, 31, 14])
    demands = np.array([97.0, 610, 395, 211])
    configurations, usage_counts = solve_configuration_lp(sizes, demands, 100)
    dual_prices = np.linalg.solve(configurations, np.ones(4))
    assert (
        usage_counts @ configurations == pytest.approx(demands)
        and usage_counts.min() >= 0
    )
    assert all(
        dual_prices @ c <= 1.0001
        for c in product(range(8), repeat=4)
        if sizes @ c <= 100
    )


def test_plan_is_optimal_where_best_fit_is_suboptimal():
    billion = 10**9
    counts = {51: 6 * billion, 27: 6 * billion, 26: 6 * billion, 23: 12 * billion}
    greedy_plan = PackingPlan(100)
    greedy_plan.best_fit(counts)
    assert greedy_plan.n_sequences == 11 * billion
    assert plan_packing(counts, 100, 0.2, 5).n_sequences == 9 * billion


def test_splits_only_long_documents_with_remainder_first(spark, vocabulary, tokenizer):
    rows = (
        [(n, " a" * n) for n in (62, 63, 64, 127, 128)]
        + [(1, generate_text(1, 99))]
        + EDGE_CASE_ROWS
    )
    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*tokenizer.encode(text or "").ids, 7], "<u4")
        for piece_idx, end in enumerate(reversed(range(len(token_ids), 0, -64))):
            start = max(end - 64, 0)
            expected.append(
                (doc_id, piece_idx, start, end - start, token_ids[start:end].tobytes())
            )
    packed = pack(
        split_into_pieces(documents(spark, rows), vocabulary, 7, 64), 64
    ).collect()
    assert sort_rows(row[:5] for row in packed) == sort_rows(expected)
    count_gapless_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed], 64
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (n, 40 if n % 3 else rng.randint(1, 100), "old", "extra") for n in range(6000)
    ]
    pieces_df = make_df(spark, rows, "n int, length int, offset string, rank string")
    single_partition, multi_partition = (
        collect_sorted(
            pack(pieces_df.repartition(n), 100), "sequence_id", "offset", "length", "n"
        )
        for n in (1, 5)
    )
    assert single_partition == multi_partition and Counter(
        row[3] for row in single_partition
    ) == Counter(range(6000))
    count_gapless_sequences([row[:3] for row in single_partition], 100)


def test_sample_corpus_packs_within_one_percent_of_lower_bound(spark, medium_data):
    placements = collect_sorted(
        queries.packed_sequences(spark, medium_data), "sequence_id", "offset", "length"
    )
    assert (
        count_gapless_sequences(placements, 2048)
        <= 1.01 * sum(row[2] for row in placements) / 2048
    )


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark, vocabulary):
    assert pack(split_into_pieces(documents(spark, []), vocabulary, 0)).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack(make_df(spark, [(11,), (None,), (3,)], "length int"), 10)
