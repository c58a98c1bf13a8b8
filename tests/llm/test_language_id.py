import numpy as np
import pyarrow as pa

from tests.builders import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from wafsift.llm import queries
from wafsift.llm.language_id import (
    identify_languages,
    filter_identified_languages,
    train_language_filters,
)

# Use more than eight languages so the bitmask spans multiple bytes.
SYLLABLES = {f"l{c}": " ".join(c + vowel for vowel in "aeiou") for c in "bdfgklmnp"}
SYLLABLES |= {"ru": "да не мо ли", "zh": "漢 字 語 文"}
TRAINING_ROWS = [
    (n, generate_text(n, 300 + n, SYLLABLES[lang]), lang)
    for n, lang in enumerate(SYLLABLES)
]


def test_identifies_language_of_unseen_text_regardless_of_label(spark):
    filters = train_language_filters(
        documents(spark, [*TRAINING_ROWS, (50, None, "xx"), *EDGE_CASE_ROWS])
    )
    unseen = [
        (n, generate_text(99, 8, parts).upper(), "lb")
        for n, parts in enumerate(SYLLABLES.values())
    ]
    docs = documents(
        spark, [*unseen, (20, "12 ... 😀"), (21, "qqq www"), *EDGE_CASE_ROWS]
    )
    predictions = collect_sorted(identify_languages(docs, filters))
    by_id = {doc_id: rest for doc_id, *rest in predictions}
    assert [row[:1] for row in predictions] == collect_sorted(docs, "doc_id")
    assert [by_id[n][0] for n, *_ in unseen] == list(SYLLABLES)
    assert all(by_id[n] == ["und", 0] for n in (20, 9001, 9002, 9003))
    assert by_id[21] == [filters.languages[0], 0]

    filtered_df = filter_identified_languages(docs, filters)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df, "doc_id", "text", "lang") == sort_rows(unseen)


def test_saturated_filter_false_positives_do_not_inflate_scores(spark):
    letters = " ".join("abcdefghijklm")
    rows = [
        (0, generate_text(0, 250, letters), "varied"),
        (1, generate_text(1, 250, "zo zu"), "plain"),
    ]
    filters = train_language_filters(documents(spark, rows), slot_bits=11)
    unknown_texts = pa.array([generate_text(2, 3000, " ".join("npqrstvwxy"))])
    assert filters.false_positive_rates.max() > 0.4 and np.all(
        filters.shares(unknown_texts) < 0.1
    )


def test_accuracy_on_held_out_documents(spark, medium_data):
    docs = queries.read_table(spark, medium_data, "documents")
    predictions = (
        queries.language_predictions(spark, medium_data).join(docs, "doc_id").toPandas()
    )
    assert (
        0.2 < predictions.held_out.mean() < 0.3
        and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98


def test_untrained_filters_predict_undetermined_and_keep_documents_with_words(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "words"), (2, "123"), (3, None)])
    filters = train_language_filters(empty_df)
    assert collect_sorted(identify_languages(docs, filters)) == [
        (n, "und", 0) for n in (1, 2, 3)
    ]
    assert collect_sorted(filter_identified_languages(docs, filters), "doc_id") == [
        (1,)
    ]
    assert identify_languages(empty_df, filters).collect() == []
