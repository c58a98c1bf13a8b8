"""Webhook client for posting JSON payloads."""

from __future__ import annotations

import hashlib
import hmac
import http.client
import secrets
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

# (url, body, headers, timeout in seconds) -> (status code, response text)
Transport = Callable[[str, bytes, Mapping[str, str], float], tuple[int, str]]

_RETRYABLE_STATUS_CODES = frozenset({408, 429, 500, 502, 503, 504})


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Disables redirects, which would drop the body and report the empty request as delivered."""

    def redirect_request(self, *_):
        return None


def http_post(
    url: str, body: bytes, headers: Mapping[str, str], timeout: float
) -> tuple[int, str]:
    """POST over HTTP or HTTPS. Return the response for any status; raise if there is no response."""
    request = urllib.request.Request(url, body, dict(headers), method="POST")
    try:
        response = urllib.request.build_opener(_NoRedirectHandler).open(
            request, timeout=timeout
        )
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


class DeliveryResult(NamedTuple):
    """The result of a payload's final delivery attempt.

    If there was no response, `status_code` is None and `response_text` holds the error.
    """

    signature: str
    attempts: int
    status_code: int | None
    response_text: str


@dataclass(frozen=True)
class Webhook:
    """An HTTP endpoint that receives alerts.

    The `signature` header holds 64 hex digits: the body's HMAC-SHA256 keyed with `secret`, which
    the receiver can verify, or a random token if there is no secret.
    """

    url: str
    secret: bytes | None = field(default=None, repr=False)
    transport: Transport = http_post
    timeout_seconds: float = 10.0
    max_attempts: int = 3
    first_pause_seconds: float = 0.5

    def sign(self, body: bytes) -> str:
        """Return the value of the `signature` header."""
        if self.secret is None:
            return secrets.token_hex(32)
        return hmac.new(self.secret, body, hashlib.sha256).hexdigest()

    def post(self, payload_id: str, payload: str) -> DeliveryResult:
        """Send a payload, retrying transient failures with exponential backoff."""
        body = payload.encode()
        headers = {
            "Content-Type": "application/json",
            "signature": self.sign(body),
            "Idempotency-Key": payload_id,
        }
        for attempt in range(1, self.max_attempts + 1):
            if attempt > 1:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 2))
            try:
                status, text = self.transport(
                    self.url, body, headers, self.timeout_seconds
                )
            except (OSError, http.client.HTTPException) as error:
                status, text = None, repr(error)
            if status is not None and status not in _RETRYABLE_STATUS_CODES:
                break
        return DeliveryResult(headers["signature"], attempt, status, text)
