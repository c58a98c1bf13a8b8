"""Tests for secret detection and redaction. All credentials, users and hosts are fake."""

import hashlib
import random
import re

from tests.builders import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows
from wafsift.llm import queries
from wafsift.llm.secret_scan import find_secrets, redact_secrets

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_RANDOM_KEY = "madeUp0Key/madeUp1Key+madeUp2KeymadeUp3K"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

# (kind, pattern, capture group to measure, minimum length of that group)
HIGH_CONFIDENCE_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def find_high_confidence_spans(text):
    matches = sorted(
        (match.start(), pattern_idx, f"{kind}:{match.start()}:{match.end()}")
        for pattern_idx, (kind, pattern, group, min_length) in enumerate(
            HIGH_CONFIDENCE_PATTERNS
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def make_fuzz_rows():
    parts = [
        "token",
        "PassWord",
        "API_key",
        "ſecret",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é😀",
        "abc",
    ]
    parts += [
        "AKIA",
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        "0123456789ab",
        "0123456789a",
        "token=",
        "user=",
    ]
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(parts, k=30))) for n in range(400)]
    return [
        *rows,
        rows[0],
        (1, rows[2][1]),
        (400, "é token=abcdef user=x " * 20_000),
        *EDGE_CASE_ROWS,
    ]


def test_high_confidence_findings_match_reference_regexes(spark, tmp_path):
    rows = make_fuzz_rows()
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.secret_findings(spark, tmp_path)
    expected = []
    for doc_id, text in rows:
        spans = find_high_confidence_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind, *_ in HIGH_CONFIDENCE_PATTERNS
        ]
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        expected.append((doc_id, *counts, digest, spans))
    high_confidence_prefixes = ("assign:", "access:", "hex:")
    actual = [
        (
            *row[:5],
            [
                span
                for span in row.spans.split(",")
                if span.startswith(high_confidence_prefixes)
            ],
        )
        for row in report_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)


def test_low_confidence_candidates_require_nearby_supporting_match_in_same_paragraph(
    spark,
):
    cases = {
        FAKE_RANDOM_KEY: [],
        "user=ann host=db.invalid": [],
        "pwd=one pass=two": [],
        f"user={FAKE_RANDOM_KEY}": [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_RANDOM_KEY}": [
            ("access", FAKE_ACCESS_KEY),
            ("random", FAKE_RANDOM_KEY),
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_RANDOM_KEY}": [("access", FAKE_ACCESS_KEY)],
        "😀 user=ann; password=abc": [
            ("account", "user=ann"),
            ("short_value", "password=abc"),
        ],
        f"192.0.2.1:22{' ' * 200}pwd=x": [
            ("address", "192.0.2.1:22"),
            ("key", "pwd=x"),
        ],
        f"192.0.2.1:22{' ' * 201}pwd=x": [],
        "see https://site.invalid/page": [],
        "db://ann:pw@db.invalid/x": [
            ("url_password", "://ann:pw"),
            ("url_user", "://ann"),
            ("url", "://ann:pw@db.invalid"),
        ],
    }
    spans_by_id = dict(find_secrets(documents(spark, enumerate(cases))).collect())
    actual = {
        t: [(kind, t[start:end]) for kind, start, end in spans_by_id[n]]
        for n, t in enumerate(cases)
    }
    assert actual == cases


def test_url_scheme_is_not_matched_as_host_and_long_values_do_not_hang(spark):
    texts = [
        "pwd=x host=jdbc:db://db.invalid",
        f"host={'z' * 400_000}://x",
        "host:" * 100_000,
    ]
    spans_by_id = dict(find_secrets(documents(spark, enumerate(texts))).collect())
    assert [[span.kind for span in spans_by_id[n]] for n in range(3)] == [
        ["key", "url"],
        [],
        [],
    ]


def test_redacts_only_secret_values(spark):
    cases = {
        f'é token = "{"0f" * 20}" and {FAKE_ACCESS_KEY}': 'é token = "[REDACTED]" and [REDACTED]',
        f"{FAKE_ACCESS_KEY} 😀": "[REDACTED] 😀",
        "db://ann:pé@db.invalid/x": "db://[REDACTED]:[REDACTED]@[REDACTED]/x",
        "é token=abcdef " * 20_000: "é token=[REDACTED] " * 20_000,
    }
    docs = documents(spark, [*enumerate(cases), *enumerate(cases), *EDGE_CASE_ROWS])
    redacted_df = redact_secrets(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = [*enumerate(cases.values()), *enumerate(cases.values()), *EDGE_CASE_ROWS]
    assert collect_sorted(redacted_df, "doc_id", "text") == sort_rows(expected)


def test_empty_input_returns_no_findings(spark):
    empty_df = documents(spark, [])
    assert find_secrets(empty_df).collect() == redact_secrets(empty_df).collect() == []
