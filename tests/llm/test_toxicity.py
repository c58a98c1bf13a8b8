"""Tests for toxicity scoring. All insults are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df, collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from wafsift.llm import queries
from wafsift.llm.string_kernel import DECAY, DEGREE, MAX_SPAN, Landmarks
from wafsift.llm.toxicity import Sentences, score_toxicity, train_toxicity

INSULTS = ["grumpwit", "dizzwhack", "fopdoodle"]


def make_toxic_text(seed, *insults):
    words = generate_text(seed, 60).split()
    for insult in insults:
        words.insert(random.Random(seed + len(words)).randrange(60), insult)
    return " ".join(words)


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


def test_subsequence_kernel_matches_reference_implementation():
    def extract_features(word):
        word, weights = f" {word} ", Counter()
        for i, j, k in combinations(range(len(word)), 3):
            if k - i < MAX_SPAN:
                weights[word[i] + word[j] + word[k]] += DECAY ** (k - i - 2)
        norm = np.linalg.norm(list(weights.values()))
        return Counter({key: weight / norm for key, weight in weights.items()})

    def reference_kernel(a, b):
        return (
            sum(
                weight * extract_features(b)[key]
                for key, weight in extract_features(a).items()
            )
            ** DEGREE
        )

    words = ["a", "banana", "bandana", "ananas", "été", "漢字漢字", "xyz"]
    actual = np.vstack([*Landmarks(pa.array(words[:6])).kernel(pa.array(words))])
    np.testing.assert_allclose(
        actual, [[reference_kernel(a, b) for b in words[:6]] for a in words], atol=1e-6
    )
    assert next(
        Landmarks(pa.array(["a"])).kernel(pa.array(["a"]))
    ).item() == pytest.approx(1)


def test_texts_are_tokenized_into_sentences_of_normalized_words():
    parsed = Sentences.of(pa.array(["", "A.b.c! x y z go-on\nq", "12 ?", "word " * 40]))
    words = parsed.vocabulary.take(parsed.words).to_pylist()
    assert words == ["abc", "xyz", "goon", "q", *["word"] * 40]
    assert parsed.sentence_bounds.tolist() == [0, 1, 3, 4, 36, 44]
    assert parsed.text_bounds.tolist() == [0, 0, 3, 3, 5]


def test_detects_obfuscated_insults_at_any_position(spark):
    rng = random.Random(0)
    insults = [rng.choices(INSULTS, k=count) for count in (1, 0, 2, 0) * 75]
    rows = [(n, make_toxic_text(n, *words)) for n, words in enumerate(insults)]
    labels = [(n, 1 - n % 2) for n in range(300)] + [
        (None, 1),
        (9001, 1),
        (9002, None),
        (9007, 0),
    ]
    model = train_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), make_labels_df(spark, labels * 2), 200
    )

    obfuscated_insults = [
        "GRUMPWIT",
        "grumpxwit",
        "g.r.u.m.p.w.i.t",
        "d i z z w h a c k",
        "fopdooodle",
    ]
    toxic_texts = [
        make_toxic_text(500 + n, word) for n, word in enumerate(obfuscated_insults)
    ]
    toxic_texts.append(f"{generate_text(7, 20_000)} grumpwit. dizzwhack")
    clean_texts = [generate_text(600 + n, 60) for n in range(20)]
    docs_df = documents(spark, [*enumerate(toxic_texts + clean_texts), *EDGE_CASE_ROWS])
    scored_rows = collect_sorted(score_toxicity(docs_df, model))
    assert [row[:1] for row in scored_rows] == collect_sorted(docs_df, "doc_id")
    assert [doc_id for doc_id, _, predicted in scored_rows if predicted] == list(
        range(len(toxic_texts))
    )
    assert all(0 <= score <= 1 for _, score, _ in scored_rows)
    assert model.scores(pa.array([""]))[0] < 0.5


def test_predicts_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labeled_pdf = scored_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    positive_rates = labeled_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02


@pytest.mark.parametrize(
    ("known", "score"), [([], 0), ([(1, 1)], 1), ([(2, 1), (3, 0)], 0.5)]
)
def test_score_falls_back_to_class_prior_for_degenerate_training_data(
    spark, known, score
):
    docs_df = documents(spark, [(1, "some words"), (2, None), (3, "")])
    model = train_toxicity(docs_df, make_labels_df(spark, known))
    assert collect_sorted(score_toxicity(docs_df, model), "score") == [(score,)] * 3
    assert score_toxicity(documents(spark, []), model).collect() == []
