"""Sample tables extended with edge-case rows. All added values are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import ATTACK_FIELDS, NOON, add_file, make_log, make_site_page
from wafsift.sources.schemas import SCHEMAS

# Window, scheduled range and batch boundaries, plus one microsecond before and after each.
BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(boundary) + timedelta(microseconds=offset)
    for boundary in (
        "1969-12-31 23:55",
        "2025-03-09 02:30",
        "2025-06-03 00:00",
        "2025-06-07 00:00",
        "2025-06-11 00:00",
        "2025-06-11 00:03",
        "2025-06-11 00:05",
        "2025-06-11 10:00",
        "2025-06-12 11:50",
        "2025-06-12 12:00",
    )
    for offset in (-1, 0, 1)
]
DELAYS = [
    timedelta(minutes=m, microseconds=offset) for m in (0, 10) for offset in (-1, 0, 1)
]
LOG_VALUES = {
    "client_ip": [
        None,
        "",
        " 7.0.0.1",
        "7.0.0.1",
        "7.0.0.200",
        "7::1",
        "7:0::0:1",
        "::FFFF:7.0.0.1",
    ],
    "country": [None, "", "DE"],
    "host_names": [
        None,
        [],
        [None],
        [""],
        ["odd.test"],
        [None, "odd.test"],
        ["odd.test", "x"] * 2,
    ],
    "url_path": [
        None,
        "",
        "null",
        " ",
        "/",
        '/"a",\r\n..\\',
        "/%2E%2e%2F../",
        "/é😀" * 900 + "../",
    ],
    "method": [None, "", "GET", "get"],
    "referrer": [None, "", "cid=", "cid=&cid=1", "xcid=é#"],
    "user_agent": [None, "", "tool"],
    "log_type": [None, "TR", "TR", "WF", "WF", "wf"],
    "attack_description": [None, ATTACK_FIELDS["attack_description"], "OTHER"],
    "status_code": [None, -1, 399, 400],
    "request_bytes": [None, 0, -5, 2**40],
    "response_bytes": [None, 7],
    "response_timetaken": [None, 1],
    "server_time": [None, 2],
}
NETWORKS = [
    ("7.0.0.9/24", 1, "ÖDD hosting"),
    ("7.0.0.0/24", 2, "ödd Hosting and Vyxtral"),
    ("7.0.0.128/25", None, None),
    ("7::/127", 3, "Ödd Hosting"),
    ("::ffff:0:0/96", 4, ""),
    ("7.0.0.1/33", 5, "Ödd Hosting"),
    ("junk", 6, "Ödd Hosting"),
]


def _make_random_log(rng: random.Random, log_id: int) -> dict:
    ts = rng.choice([None, *BOUNDARY_TIMESTAMPS])
    is_recent = ts is not None and ts.year == NOON.year
    values = {column: rng.choice(choices) for column, choices in LOG_VALUES.items()}
    document = make_log(
        log_id, ts, ts + rng.choice(DELAYS) if is_recent else NOON, **values
    )
    if rng.random() < 0.2:
        document[rng.choice(["client", "host", "url", "http", "user_agent", "waf"])] = (
            None
        )
    return document


def _make_random_delivery(rng: random.Random, delivery_id: int) -> tuple:
    body = _make_random_log(rng, 0)
    body["@timestamp"] = rng.choice([body["ts"], body["ts"], 1749729600000, "soon"])
    body[rng.choice(["client", "host", "url", "waf", "extra"])] = rng.choice(
        ["x", 7, {}, []]
    )
    raw_body = json.dumps(body, default=datetime.isoformat) + rng.choice(
        ["", "", "\n", "}"]
    )
    return (
        delivery_id,
        -rng.randrange(780, 820),
        rng.choice(BOUNDARY_TIMESTAMPS[-2:]),
        raw_body,
    )


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> None:
    """Copy the sample tables to `output_dir` and append edge-case rows with negative IDs."""
    for table in SCHEMAS:
        add_file(output_dir, table, pq.read_table(f"{sample_dir}/{table}.parquet"))
    rng = random.Random(14)
    job_names = ["vps_detection"] * 3 + [
        "traversal_training",
        "recon_detection",
        "VPS_detection",
    ]
    job_runs = [
        (
            -n,
            rng.choice(job_names),
            rng.choice(BOUNDARY_TIMESTAMPS),
            rng.choice([None, -1, 0, 1, 7, 60, 10**6]),
        )
        for n in range(1, 80)
    ]
    page_history = [
        make_site_page(
            -n,
            *rng.sample(["odd.test", "x", ""], rng.randrange(3)),
            url=rng.choice("pq"),
            fetched_at=rng.choice(BOUNDARY_TIMESTAMPS),
            status=rng.choice([200, 200, 503, None]),
        )
        for n in range(1, 80)
    ]
    deliveries = [_make_random_delivery(rng, -n) for n in range(1, 200)]
    add_file(output_dir, "waf_logs", [_make_random_log(rng, -n) for n in range(1, 800)])
    add_file(output_dir, "log_deliveries", deliveries + deliveries[:20])
    add_file(output_dir, "job_runs", job_runs)
    add_file(
        output_dir,
        "admin_pages",
        [make_site_page(-1, "odd.test", "", "https://odd.test")],
    )
    add_file(output_dir, "admin_page_history", page_history)
    add_file(output_dir, "asn_networks", NETWORKS)
    add_file(output_dir, "vps_providers", [("Ödd Hosting",)])
