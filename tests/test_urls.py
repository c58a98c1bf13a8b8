import random
import re

from pyspark.sql import functions as F

from tests.builders import make_df
from wafsift.functions.urls import (
    TRAVERSAL_SIGNATURES,
    matches_traversal_rule,
    url_feature_columns,
    user_id,
)


def random_texts(tokens, count=3000):
    rng = random.Random(1)
    return [
        None,
        "",
        *("".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(count)),
    ]


PATHS = random_texts(
    [
        ".",
        "..",
        "/",
        "\\",
        "%2e",
        "%2E",
        "%2f",
        "%2F",
        "%5c",
        "%252e",
        "%255C",
        "%2",
        "a",
        "\n",
        "😀",
        "．",
    ]
) + ["x" * 20_000 + "../", "%252e%252e%255c", "%252e%252e%252f"]


def evaluate_columns(spark, texts, *columns):
    df = make_df(spark, [(text,) for text in texts], "text string").repartition(2)
    return {row[0]: tuple(row[1:]) for row in df.select("text", *columns).collect()}


def test_url_features_match_python_reference(spark):
    actual = evaluate_columns(
        spark, PATHS, *url_feature_columns(F.col("text")).values()
    )
    for path in PATHS:
        text = path or ""
        fragment_count = len(re.findall(r"\.\./|%2e|%2f", text.lower()))
        expected = (
            len(text),
            text.count("."),
            text.count("/"),
            fragment_count,
            text[-1:] == "/",
        )
        assert actual[path] == expected, path


def test_traversal_rule_matches_exactly_the_known_signatures(spark):
    actual = evaluate_columns(spark, PATHS, matches_traversal_rule(F.col("text")))
    for path in PATHS:
        assert actual[path] == (
            any(s in (path or "").lower() for s in TRAVERSAL_SIGNATURES),
        ), path


def test_user_id_extracts_first_non_empty_cid(spark):
    expected = {
        None: None,
        "": None,
        "?cid=": None,
        "CID=7": None,
        "xcid=9#f": "9#f",
        "cid=&cid=7&cid=8": "7",
        "a?cid= 007\nx&b": " 007\nx",
    }
    actual = evaluate_columns(spark, expected, user_id(F.col("text")))
    assert {text: value for text, (value,) in actual.items()} == expected
