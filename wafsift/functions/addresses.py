"""IPv4 and IPv6 text as one comparable form, without leaving the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"^(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}\z"
_IPV6_GROUPS_PATTERN = "(?:[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,7})?"
_IPV6_PATTERN = rf"^{_IPV6_GROUPS_PATTERN}(?:::{_IPV6_GROUPS_PATTERN})?\z"


def _ipv4_to_hex_sql(text: str) -> str:
    """SQL for the eight hex digits of a dotted quad, null for any other text."""
    number = " + ".join(
        f"bigint(substring_index(substring_index({text}, '.', {place}), '.', -1))"
        f" * {256 ** (4 - place)}"
        for place in range(1, 5)
    )
    return f"CASE WHEN {text} RLIKE r'{_IPV4_PATTERN}' THEN lpad(hex({number}), 8, '0') END"


def _ipv6_groups_to_hex_sql(text: str) -> str:
    """SQL for colon-separated groups as four digits each, with `_` standing for a `::` gap."""
    marked = f"translate(replace({text}, '::', '_'), 'abcdef', 'ABCDEF')"
    padded = f"regexp_replace({marked}, '[0-9A-F]+', '000$0')"
    joined = f"regexp_replace({padded}, '0*([0-9A-F]{{4}})(?![0-9A-F]):?', '$1')"
    return f"CASE WHEN {text} RLIKE r'{_IPV6_PATTERN}' THEN {joined} END"


def with_hex_address(rows: DataFrame, source: str, target: str) -> DataFrame:
    """Add `target`: the family (`4` or `6`) followed by the address in 8 or 32 hex digits.

    Every spelling of one address gives the same text, and a network's addresses share a prefix of
    it. Blanks, ports, zones and leading zeros in decimal octets make an address invalid: null.
    `::ffff:a.b.c.d` is an IPv6 address.
    """
    text = f"`{source}`"
    tail = f"substring_index({text}, ':', -1)"
    colon_form = f"""
        CASE WHEN NOT contains({text}, ':') THEN NULL
             WHEN _quad IS NULL THEN {text}
             ELSE concat(left({text}, length({text}) - length({tail})),
                         left(_quad, 4), ':', substr(_quad, 5)) END"""
    address = """
        CASE WHEN _colon_form IS NULL THEN concat('4', _quad)
             WHEN length(_digits) = 32 THEN concat('6', _digits)
             WHEN length(_digits) < 32 AND contains(_digits, '_')
             THEN concat('6', replace(_digits, '_', repeat('0', 33 - length(_digits)))) END"""
    return (
        rows.withColumn("_quad", F.expr(_ipv4_to_hex_sql(tail)))
        .withColumn("_colon_form", F.expr(colon_form))
        .withColumn("_digits", F.expr(_ipv6_groups_to_hex_sql("_colon_form")))
        .withColumn(target, F.expr(address))
        .drop("_quad", "_colon_form", "_digits")
    )
