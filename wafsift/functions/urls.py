"""Matching and feature extraction for URL paths and referrers, without decoding or trimming."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain, URL-encoded and double-encoded variants of the parent directory sequence.
TRAVERSAL_SIGNATURES = (
    "%2e%2e%2f",
    "%2e%2e/",
    "../",
    "..%2f",
    "%2e%2e%5c",
    "..\\",
    "%2e%2e\\",
    "..%5c",
    "%252e%252e%255c",
    "..%255c",
)

# Substrings counted by the `num_traversals` feature.
TRAVERSAL_FRAGMENTS = ("../", "%2e", "%2f")

# Classifier features. The order must match the feature indices in stored trees.
URL_FEATURES = (
    "url_length",
    "num_dots",
    "num_slashes",
    "num_traversals",
    "ends_with_slash",
)

# Matches the referrer parameter that contains the signed-in user's ID.
USER_ID_PATTERN = "cid=([^&]+)"


def _build_alternation_pattern(substrings: Sequence[str]) -> str:
    return "(?i)" + "|".join(re.escape(substring) for substring in substrings)


def _may_contain_traversal(path: Column) -> Column:
    """Prefilter with a cheap substring search to skip regex evaluation for normal paths."""
    return path.contains("..") | path.contains("%2")


def contains_any(path: Column, substrings: Sequence[str]) -> Column:
    """Check whether `path` contains any of the literal `substrings`, ignoring case.

    A null path returns false.
    """
    return F.coalesce(path.rlike(_build_alternation_pattern(substrings)), F.lit(False))


def matches_traversal_rule(path: Column) -> Column:
    """Check whether `path` contains a traversal signature. Never returns null."""
    return _may_contain_traversal(path) & contains_any(path, TRAVERSAL_SIGNATURES)


def url_feature_columns(path: Column) -> dict[str, Column]:
    """Return the five integer feature columns, keyed by name. A null path is treated as empty."""
    text = F.coalesce(path, F.lit(""))

    def count_occurrences(character: str) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))

    fragment_count = F.regexp_count(
        text, F.lit(_build_alternation_pattern(TRAVERSAL_FRAGMENTS))
    )
    return {
        "url_length": F.length(text),
        "num_dots": count_occurrences("."),
        "num_slashes": count_occurrences("/"),
        "num_traversals": F.when(
            _may_contain_traversal(text), fragment_count
        ).otherwise(0),
        "ends_with_slash": text.endswith("/").cast("int"),
    }


def user_id(referrer: Column) -> Column:
    """Extract the first non-empty `cid=` value anywhere in `referrer`, or null if there is none."""
    matches = F.regexp_extract_all(referrer, F.lit(USER_ID_PATTERN))
    return F.when(referrer.contains("cid="), F.get(matches, 0))
