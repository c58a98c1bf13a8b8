"""Tests for alert payloads and delivery. They use a dummy secret and make no network calls."""

import hashlib
import hmac
import io
import json
import urllib.error
import urllib.request

import pytest

from tests.builders import (
    NOON,
    add_file,
    minutes_after_noon,
    make_log,
    make_logs_df,
    collect_sorted,
)
from wafsift.inputs import Inputs
from wafsift.jobs.alerts import queue_alerts, send_traversal_alerts
from wafsift.operators.alerts import (
    TRAVERSAL_ALERT,
    traversal_findings,
    traversal_payloads,
)
from wafsift.sources.tables import Table
from wafsift.sources.webhook import Webhook
from wafsift.stores.outbox import Outbox

URL = "https://alerts.invalid/hook"


def test_large_window_is_split_into_ordered_chunks(spark, either_plan):
    burst_logs = [
        make_log(n, minutes_after_noon(seconds=n % 3), url_path="/../")
        for n in range(2500)
    ]
    other_logs = [
        make_log(-1, minutes_after_noon(5), url_path="..\\"),
        make_log(-2, None, url_path="/../"),
        make_log(-3),
    ]
    chunks = sorted(
        traversal_payloads(
            make_logs_df(spark, burst_logs + other_logs).repartition(4)
        ).collect()
    )
    sorted_ids = sorted(range(2500), key=lambda n: (n % 3, n))
    expected = [
        (NOON, 0, sorted_ids[:1000]),
        (NOON, 1, sorted_ids[1000:2000]),
        (NOON, 2, sorted_ids[2000:]),
        (minutes_after_noon(5), 0, [-1]),
    ]
    for chunk, (window_start, chunk_index, ids) in zip(chunks, expected, strict=True):
        assert chunk[:5] == (window_start, chunk_index, len(ids), ids[0], ids[-1])
        assert [record["log_id"] for record in json.loads(chunk.payload)["data"]] == ids


def test_payload_preserves_nulls_and_special_characters(spark):
    path = '/../"é😀"\\\n\0'
    finding = make_log(
        1,
        minutes_after_noon(microseconds=123_999),
        url_path=path,
        client_ip=None,
        host_names=[],
    )
    expected_record = {
        "log_id": 1,
        "timestamp": "2025-06-12T12:00:00.123",
        "client_ip": None,
        "host_name": None,
    }
    assert json.loads(
        traversal_payloads(make_logs_df(spark, [finding])).first().payload
    ) == {
        "anomaly": "directory_traversal",
        "data": [{**expected_record, "url_path": path}],
    }


def test_rerun_posts_only_rejected_or_new_payloads(spark, tmp_path):
    add_file(
        tmp_path,
        "waf_logs",
        [make_log(n, minutes_after_noon(5 * n), url_path=f"/../{n}") for n in range(3)],
    )
    inputs = Inputs(spark, tmp_path)
    output_dir = str(tmp_path / "outbox")
    rejecting_webhook = Webhook(
        URL,
        transport=lambda url, body, *_: (
            (400, "no") if b"/../1" in body else (200, "ok")
        ),
    )
    receipts_df, summary = send_traversal_alerts(inputs, output_dir, rejecting_webhook)
    assert collect_sorted(receipts_df, "window_start", "status_code") == [
        (minutes_after_noon(0), 200),
        (minutes_after_noon(5), 400),
        (minutes_after_noon(10), 200),
    ]
    assert summary == {"undelivered": 1}

    add_file(
        tmp_path, "waf_logs", [make_log(9, minutes_after_noon(11), url_path="/../late")]
    )
    receipts_df, summary = send_traversal_alerts(
        inputs, output_dir, Webhook(URL, transport=lambda *_: (202, "again"))
    )
    second_run_df = receipts_df.filter("response_text = 'again'")
    assert collect_sorted(second_run_df, "window_start", "n_records") == [
        (minutes_after_noon(5), 1),
        (minutes_after_noon(10), 1),
    ]
    assert (summary, Outbox(spark, output_dir).payloads().count()) == (
        {"undelivered": 0},
        4,
    )


def test_late_finding_preserves_existing_chunks_and_restart_skips_completed_steps(
    spark, tmp_path, monkeypatch
):
    add_file(
        tmp_path,
        "waf_logs",
        [make_log(n, minutes_after_noon(1), url_path="/../") for n in range(2500)],
    )
    inputs = Inputs(spark, tmp_path)
    output_dir = str(tmp_path / "outbox")
    outbox = Outbox(spark, output_dir)
    webhook = Webhook(URL, transport=lambda *_: (200, "ok"))
    outbox.add_findings([(TRAVERSAL_ALERT, traversal_findings(inputs.logs()))])
    original_append = Table.append

    def interrupt_after_first_receipts(table, df):
        original_append(table, df)
        if not table.read().isEmpty():
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", interrupt_after_first_receipts)
        outbox.deliver(webhook, connections=2, payloads_per_step=1)
    assert 0 < outbox.pending().count() < 3

    add_file(
        tmp_path, "waf_logs", [make_log(-1, minutes_after_noon(0), url_path="/../")]
    )
    receipts_df, _ = send_traversal_alerts(inputs, output_dir, webhook, connections=2)
    assert collect_sorted(receipts_df, "n_records") == [(1,), (500,), (1000,), (1000,)]


def test_alerts_are_queued_once_per_detector_and_never_updated(world, tmp_path):
    def make_scan_logs(log_ids, arrival_time):
        probe_fields = {"client_ip": "x", "status_code": 404}
        return [
            make_log(
                n, minutes_after_noon(1), arrival_time, url_path=f"/{n}", **probe_fields
            )
            for n in log_ids
        ]

    initial_logs = [
        *make_scan_logs(range(100, 400), minutes_after_noon(1)),
        make_log(1, minutes_after_noon(2), referrer="cid=7", url_path="/../"),
    ]
    late_logs = [
        *make_scan_logs(range(400, 500), minutes_after_noon(60)),
        make_log(2, minutes_after_noon(1), minutes_after_noon(60), url_path="/../"),
    ]
    add_file(tmp_path, "waf_logs", initial_logs + late_logs)
    output_dir = f"{tmp_path}/out"
    first_batch_rows = collect_sorted(
        queue_alerts(world, output_dir, [minutes_after_noon(30)]).rows
    )
    alerts_df, _ = queue_alerts(
        world,
        output_dir,
        [minutes_after_noon(30), minutes_after_noon(90), minutes_after_noon(120)],
    )
    assert collect_sorted(alerts_df.filter("batch_no = 1")) == first_batch_rows
    actual_df = alerts_df.filter("anomaly != 'reconnaissance' OR client_ip = 'x'")
    assert collect_sorted(
        actual_df, "anomaly", "log_id", "window_start", "batch_no", "user_id"
    ) == [
        ("directory_traversal", 1, NOON, 1, None),
        ("directory_traversal", 2, NOON, 2, None),
        ("reconnaissance", None, NOON, 1, None),
        ("vps", 1, NOON, 1, "7"),
    ]


@pytest.mark.parametrize(
    ("answers", "attempts", "status"),
    [
        ([200], 1, 200),
        ([503, None, 204], 3, 204),
        ([404, 200], 1, 404),
        ([None] * 4, 3, None),
    ],
)
def test_only_transient_failures_are_retried(answers, attempts, status):
    responses = iter(answers)

    def fake_transport(*_):
        if (status_code := next(responses)) is None:
            raise TimeoutError("no answer")
        return status_code, "text"

    receipt = Webhook(URL, transport=fake_transport, first_pause_seconds=0).post(
        "id", "{}"
    )
    assert (receipt.attempts, receipt.status_code, len(receipt.signature)) == (
        attempts,
        status,
        64,
    )


def test_webhook_sends_signed_json_post(monkeypatch):
    sent_requests = []

    def reject_request(opener, request, timeout):
        sent_requests.append(request)
        raise urllib.error.HTTPError(
            URL, 403, "Forbidden", {}, io.BytesIO(b"who are you")
        )

    monkeypatch.setattr(urllib.request.OpenerDirector, "open", reject_request)
    receipt = Webhook(URL, b"made-up secret").post("payload-1", '{"é": 1}')
    (request,) = sent_requests
    assert (request.method, request.full_url, request.data) == (
        "POST",
        URL,
        '{"é": 1}'.encode(),
    )
    assert request.headers == {
        "Content-type": "application/json",
        "Signature": hmac.new(
            b"made-up secret", request.data, hashlib.sha256
        ).hexdigest(),
        "Idempotency-key": "payload-1",
    }
    assert (receipt.status_code, receipt.response_text) == (403, "who are you")
