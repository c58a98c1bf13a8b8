"""Tests for parsing log deliveries. All bodies, including the malformed ones, are synthetic."""

import json
from datetime import datetime

from tests.builders import NOON, make_df
from wafsift.operators.documents import parse_deliveries

TIMESTAMP_FIELD = '"@timestamp": "2025-06-12T12:00:00Z"'


def parse_bodies(spark, bodies):
    deliveries_df = make_df(
        spark, [(n, n, NOON, body) for n, body in enumerate(bodies)], "log_deliveries"
    )
    return sorted(
        parse_deliveries(deliveries_df.repartition(2)).collect(),
        key=lambda row: row.delivery_id,
    )


def test_invalid_body_gets_first_matching_quarantine_reason(spark):
    bodies_by_reason = {
        "empty_body": [None, "", " \t\r\n"],
        "bad_json": [
            *(
                "{",
                "junk",
                "{} {}",
                "{},{}",
                "{}]",
                "{}, 1]",
                "{} x",
                "{'a': 1}",
                '{"a": NaN}',
            ),
            *(
                '{"a": 01}',
                '{"a": 1,}',
                '{"a": "\t"}',
                "\u00a0",
                "1,2",
                f"{{{TIMESTAMP_FIELD}}}}}",
            ),
        ],
        "not_object": ["[]", f"[{{{TIMESTAMP_FIELD}}}]", "null", "7", '"{}"', "true"],
        "no_timestamp": [
            "{}",
            '{"@timestamp": null}',
            f'{{"inner": {{{TIMESTAMP_FIELD}}}}}',
            '{"@Timestamp": 1}',
        ],
        "bad_timestamp": [
            '{"@timestamp": ""}',
            '{"@timestamp": {}}',
            '{"@timestamp": true}',
        ],
        None: [
            f"\n {{{TIMESTAMP_FIELD}}} \n",
            f'{{{TIMESTAMP_FIELD}, "a": 1, "a": 2, "client": {{"b": 1, "b": 2}}}}',
        ],
    }
    expected = [
        (body, reason) for reason, bodies in bodies_by_reason.items() for body in bodies
    ]
    parsed_rows = parse_bodies(spark, [body for body, _ in expected])
    assert [(row.body, row.reason) for row in parsed_rows] == expected


def test_timestamps_must_be_iso_8601_or_epoch_milliseconds(spark):
    valid_timestamps = {
        "2025-06-12T12:00:00": NOON,
        "2025-06-12T12:00:00Z": NOON,
        "2025-06-12T15:00:00+03:00": NOON,
        "2025-06-12T06:30:00-05:30": NOON,
        "2025-06-12T11:30:00-00:30": NOON,
        "2025-06-12T14:00:00+0200": NOON,
        "2025-06-12T14:00:00+02": NOON,
        "2025-06-12T12:00:00.1234569999Z": NOON.replace(microsecond=123456),
        "2025-06-12T12:00:00,5": NOON.replace(microsecond=500000),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        1749729600001: NOON.replace(microsecond=1000),
        -1: datetime(1969, 12, 31, 23, 59, 59, 999000),
    }
    invalid_timestamps = [
        *(
            "2025-06-12",
            "2025-06-12 12:00:00",
            "2025-06-12T12:00",
            "2025-02-30T12:00:00Z",
            "now",
        ),
        *(
            "2025-06-12T24:00:00",
            "2025-06-12T12:00:60",
            "2025-06-12T12:00:00 ",
            "1749729600001",
        ),
        *("2025-06-12T12:00:00Z\n", "2025-06-12T12:00:00+25:00", "0000-01-01T00:00:00"),
        *(1749729600001.0, 10**17, 10**30, [1]),
    ]
    timestamps = [*valid_timestamps, *invalid_timestamps]
    parsed_rows = parse_bodies(
        spark, [json.dumps({"@timestamp": ts}) for ts in timestamps]
    )
    assert [row.ts for row in parsed_rows] == [
        *valid_timestamps.values(),
        *[None] * len(invalid_timestamps),
    ]


def test_fields_are_extracted_only_when_json_type_matches(spark):
    cases = [
        ({"url": "/a"}, "url_path", "/a"),
        ({"url": {"path": " /é\n"}}, "url_path", " /é\n"),
        ({"url": {"query": "q"}}, "url_path", ""),
        ({"url": {"path": None}}, "url_path", None),
        ({"url": {"path": 7}}, "url_path", None),
        ({"url": ["/a"]}, "url_path", None),
        ({"url": None}, "url_path", None),
        ({"url.path": "/a"}, "url_path", None),
        ({"host": {"name": "a"}}, "host_names", ["a"]),
        ({"host": {"name": [7, "b", None]}}, "host_names", [None, "b", None]),
        ({"host": {"name": ["7", "b"]}}, "host_names", ["7", "b"]),
        ({"host": {"name": [7, "b"]}}, "host_name", None),
        ({"host": {"name": []}}, "host_name", None),
        ({"host": {"name": 7}}, "host_names", None),
        ({"host": "a"}, "host_name", None),
        ({"client": {"ip": "x", "geo": "DE"}}, "client_ip", "x"),
        ({"client": {"ip": "x", "geo": "DE"}}, "country", None),
        ({"client": {"ip": {"v": 4}}}, "client_ip", None),
        ({"client": {"ip": True}}, "client_ip", None),
        ({"client": [{"ip": "x"}]}, "client_ip", None),
        ({"Client": {"ip": "x"}}, "client_ip", None),
        (
            {"http": {"response": {"status_code": "200", "bytes": 2**40}}},
            "status_code",
            None,
        ),
        (
            {"http": {"response": {"status_code": "200", "bytes": 2**40}}},
            "response_bytes",
            2**40,
        ),
        ({"http": {"response": {"status_code": 2**31}}}, "status_code", None),
        ({"http": {"response": {"status_code": 200.0}}}, "status_code", None),
        ({"http": {"response": {"status_code": True}}}, "status_code", None),
        ({"waf": {"server_time": 2**63}}, "server_time", None),
        ({"waf": {"server_time": -(2**63)}}, "server_time", -(2**63)),
    ]
    parsed_rows = parse_bodies(
        spark, [json.dumps(document) for document, _, _ in cases]
    )
    for row, (document, column, expected) in zip(parsed_rows, cases):
        assert row[column] == expected, document


def test_documents_exceeding_parser_limits_are_quarantined(spark):
    def make_bodies(depth, n_digits, key_length):
        nested_array = "[" * depth + "]" * depth
        number = "1" * n_digits
        key = "k" * key_length
        extra_fields = [f'"a": {nested_array}', f'"a": {number}', f'"{key}": 1']
        return [f"{{{TIMESTAMP_FIELD}, {field}}}" for field in extra_fields]

    parsed_rows = parse_bodies(
        spark, make_bodies(990, 1000, 50_000) + make_bodies(1001, 1001, 50_001)
    )
    assert [row.reason for row in parsed_rows] == [None] * 3 + ["bad_json"] * 3
