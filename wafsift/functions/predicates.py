"""Predicates on the flattened log columns, shared by several detectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wafsift.functions.urls import matches_traversal_rule

# Labels assigned by the firewall, compared by exact string match.
TRAFFIC_LOG_TYPE = "TR"
FINDING_LOG_TYPE = "WF"
TRAVERSAL_ATTACK = "DIRECTORY_TRAVERSAL_BEYOND_ROOT"

MIN_ERROR_STATUS = 400


def is_benign() -> Column:
    """Check whether the firewall logged the request as normal traffic."""
    return F.col("log_type") == TRAFFIC_LOG_TYPE


def is_finding() -> Column:
    """Check whether the firewall flagged the request for any reason."""
    return F.col("log_type") == FINDING_LOG_TYPE


def is_attack() -> Column:
    """Check whether the firewall classified the request as a directory traversal."""
    return is_finding() & (F.col("attack_description") == TRAVERSAL_ATTACK)


def is_rule_hit() -> Column:
    """Check whether the URL path contains a traversal signature."""
    return matches_traversal_rule(F.col("url_path"))


def is_error() -> Column:
    """Check whether the HTTP status code is a client or server error."""
    return F.col("status_code") >= MIN_ERROR_STATUS


def has_timestamp() -> Column:
    """Check whether the request timestamp is non-null."""
    return F.isnotnull("ts")


def has_client_ip() -> Column:
    """Check whether the client IP is neither null nor empty."""
    return F.col("client_ip") != ""


def client_ip_or_null() -> Column:
    """Return the client IP, converting empty strings to null so that counts exclude them."""
    return F.nullif("client_ip", F.lit(""))
