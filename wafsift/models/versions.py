"""Model versions as UTC timestamp strings that sort chronologically."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

VERSION_FORMAT = "%Y%m%d_%H%M%S"


class ModelError(ValueError):
    """A model is missing or malformed, or cannot be trained on the given rows."""


def next_version(latest_version: str | None) -> str:
    """Return the current time as a version, or `latest_version` plus one second if that is later."""
    now = datetime.now(timezone.utc).strftime(VERSION_FORMAT)
    if latest_version is None or now > latest_version:
        return now
    next_timestamp = datetime.strptime(latest_version, VERSION_FORMAT) + timedelta(
        seconds=1
    )
    return next_timestamp.strftime(VERSION_FORMAT)
