"""Test perplexity and quality rules against reference implementations and held-out labels."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    documents,
    sort_rows,
    generate_text,
)
from wafsift.llm.kneser_ney import KneserNeyModel, estimate_discounts
from wafsift.llm.perplexity import (
    classify_quality,
    bucket_by_language,
    compute_perplexities,
)
from wafsift.llm.quality_rules import apply_quality_rules, fit_log_ratios
from wafsift.llm.queries import read_table


def ids(spark, doc_ids):
    return make_df(spark, [(n,) for n in doc_ids], "doc_id long")


def build_reference_model(texts, order):
    """Return functions that compute P(last byte | preceding bytes) and count a text's n-grams."""

    def count_ngrams(text):
        padded = b"\xfe" * (order - 1) + (text or "").encode() + b"\xff"
        return Counter(padded[n : n + order] for n in range(len(padded) - order + 1))

    counts, counts_by_context, discounts = (
        sum(map(count_ngrams, texts), Counter()),
        defaultdict(dict),
        {},
    )
    for length in range(order, 0, -1):
        count_freqs = Counter(counts.values())
        discounts[length] = (
            0,
            *estimate_discounts(
                count_freqs[1], count_freqs[2], count_freqs[3], count_freqs[4]
            ),
        )
        for ngram, n in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = n
        counts = Counter(ngram[1:] for ngram in counts)

    def probability(ngram):
        backoff_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        next_counts = counts_by_context.get(ngram[:-1])
        discount = discounts[len(ngram)]
        if not next_counts:
            return backoff_prob
        n, discount_mass = next_counts.get(ngram[-1], 0), sum(
            discount[min(n, 3)] for n in next_counts.values()
        )
        return (n - discount[min(n, 3)] + discount_mass * backoff_prob) / sum(
            next_counts.values()
        )

    return probability, count_ngrams


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(9, 1, 50, 1)
        == (0.5, 1.0, 1.5)
    )


def test_perplexities_match_reference_model(spark):
    trusted = [
        (n, generate_text(n, 60, "bra kel o mist nu é rn sch")) for n in range(8)
    ] + [(8, None)]
    rows = [*trusted, (20, generate_text(20, 200)), *EDGE_CASE_ROWS]
    probability, count_ngrams = build_reference_model([text for _, text in trusted], 4)
    for context in (b"mis", b"\xfe\xfe\xfe", b"xyz"):
        assert sum(
            probability(context + bytes([b])) for b in range(256)
        ) == pytest.approx(1)

    def perplexity(counts):
        neg_log_likelihood = -sum(
            n * math.log(probability(ngram)) for ngram, n in counts.items()
        )
        return math.exp(neg_log_likelihood / counts.total())

    expected = sort_rows(
        (i, len((t or "").encode()), perplexity(count_ngrams(t))) for i, t in rows
    )
    model = KneserNeyModel.train(documents(spark, trusted), 4)
    scored_df = compute_perplexities(documents(spark, rows), model, block_bytes=900)
    actual = collect_sorted(scored_df, "doc_id", "n_bytes", "perplexity")
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-5
    )


def test_computes_quantiles_per_language(spark, either_plan):
    perplexities = {"en": [2, 3, 4, 40], "de": [20, 20, 40, 45], None: [7]}
    rows = [
        (lang, 5, float(value)) for lang in perplexities for value in perplexities[lang]
    ]
    scored_df = make_df(
        spark, [*rows, ("fr", 0, 1.0)], "lang string, n_bytes long, perplexity double"
    )
    assert collect_sorted(
        bucket_by_language(scored_df), "lang", "perplexity", "bucket", "kept"
    ) == [
        (None, 7, "head", True),
        ("de", 20, "head", True),
        ("de", 20, "head", True),
        ("de", 40, "middle", True),
        ("de", 45, "tail", True),
        ("en", 2, "head", True),
        ("en", 3, "head", True),
        ("en", 4, "middle", True),
        ("en", 40, "tail", False),
        ("fr", 1, "tail", False),
    ]


def test_scores_are_neutral_without_trusted_documents(spark):
    docs = documents(spark, [(1, generate_text(1, 20)), (2, None)])
    unmatched_ids = ids(spark, [None, 5])
    actual = collect_sorted(
        classify_quality(docs, unmatched_ids), "doc_id", "perplexity", "kept"
    )
    assert actual == [(1, pytest.approx(256), True), (2, pytest.approx(256), False)]
    assert not fit_log_ratios(docs, unmatched_ids).any()


def compute_expected_stats(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    windows = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(windows)
    n_repeated = len(
        {n + k for n, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    )
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    text_stats = len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>"))
    return (
        *text_stats,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
        0.0,
    )


def test_quality_statistics_match_reference(spark):
    five_gram = "v w x y z"
    texts = [
        f"{five_gram} {' '.join(map(str, range(n)))} {five_gram}" for n in (39, 40)
    ]
    texts += ["a\nb\na\n \n \na \na\r\n\n\nb", "#*$%&|<>@ " * 10]
    texts += [generate_text(1, 9), generate_text(1, 10), five_gram, five_gram]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual_df = apply_quality_rules(documents(spark, rows, partitions=1), np.zeros(16))
    assert collect_sorted(actual_df) == sort_rows(
        (i, *compute_expected_stats(text or "")) for i, text in rows
    )


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark, either_plan):
    def extract_ngrams(text):
        words = text.replace(",", " ,").split()
        return [*words, *zip(words, words[1:])]

    texts = ["a b a, c", "a b", "x x x x x a"]
    target, raw = (
        Counter(g for text in corpus for g in extract_ngrams(text))
        for corpus in (texts[:2], texts)
    )
    scale = target.total() / raw.total()
    log_ratios = {
        ngram: math.log((target[ngram] + 2) / (raw[ngram] * scale + 2)) for ngram in raw
    }
    docs = documents(spark, enumerate(texts))
    scored_df = apply_quality_rules(
        docs, fit_log_ratios(docs, ids(spark, [0, 1, 1, None]))
    )
    expected = [
        np.mean([log_ratios[ngram] for ngram in extract_ngrams(text)]) for text in texts
    ]
    assert [
        row[1] for row in collect_sorted(scored_df, "doc_id", "log_ratio")
    ] == pytest.approx(expected)


def by_rules(docs, trusted):
    return apply_quality_rules(docs, fit_log_ratios(docs, trusted))


@pytest.mark.parametrize("judge", [classify_quality, by_rules])
def test_keeps_high_quality_and_drops_low_quality_held_out_documents(
    spark, medium_data, judge
):
    labels_df = read_table(spark, medium_data, "labels")
    trusted_df = labels_df.where("quality = 1 AND doc_id % 2 = 0")
    predictions_df = judge(
        read_table(spark, medium_data, "documents"), trusted_df
    ).join(labels_df, "doc_id")
    keep_rates = (
        predictions_df.where("doc_id % 2 = 1").toPandas().groupby("quality").kept.mean()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.25


@pytest.mark.parametrize("judge", [classify_quality, by_rules])
def test_empty_input_returns_no_predictions(spark, judge):
    assert judge(documents(spark, []), ids(spark, [])).collect() == []
