"""Detect and redact credentials using only built-in DataFrame functions.

Three high-confidence patterns are reported wherever they occur. The others would produce too many
false positives: a username, a host or a random-looking string is harmless on its own. These
low-confidence candidates are reported only when a complementary match is nearby in the same
paragraph: an identifier or endpoint needs a secret, and a secret needs an identifier or endpoint.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wafsift.llm.frames import doc_id, row_key, text_or_empty
from wafsift.sources.workspace import stage_as_parquet

PROXIMITY_WINDOW = 200
MASK = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule whose regex ends in a single capture group holding the value.

    A match is high-confidence, and reported on its own, if its value has at least `sure_length`
    characters. Every match contains one of `hints`, a prefilter that lets most texts skip the regex.
    """

    name: str
    role: str
    pattern: str
    hints: tuple[str, ...] = ("",)
    sure_length: int | None = None


def _build_assignment_pattern(key_pattern: str) -> str:
    return rf"""(?i){key_pattern}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _build_setting_pattern(key_pattern: str) -> str:
    return _build_assignment_pattern(rf"(?<![a-z])(?:{key_pattern})")


_ASSIGNMENT_OPERATORS = (":", "=")
_BASE64 = "[A-Za-z0-9+/_-]"

# Reject values that are a URL scheme. Schemes are short, and an unbounded lookahead would take
# quadratic time on long values.
_NO_SCHEME = r"(?![\w:]{0,64}//)"

# Rule order determines the sort order of findings with the same start offset.
SECRET_RULES = (
    SecretRule(
        "assign",
        "secret",
        _build_assignment_pattern("(?:password|passwd|secret|token|api_?key)"),
        _ASSIGNMENT_OPERATORS,
        6,
    ),
    SecretRule("access", "identifier", "(AKIA[A-Z0-9]{16,})", ("AKIA",), 20),
    SecretRule("hex", "secret", "([0-9a-f]{24,})", sure_length=24),
    SecretRule(
        "key",
        "secret",
        _build_setting_pattern("pass|pwd|passphrase|(?:account)?key|auth|sig"),
        _ASSIGNMENT_OPERATORS,
    ),
    SecretRule(
        "url_password", "secret", r"://[\w.%+-]{1,128}:([^\s/@]{1,256})(?=@)", ("://",)
    ),
    SecretRule(
        "random",
        "secret",
        rf"(?<!{_BASE64})(?={_BASE64}{{32}})(?={_BASE64}*[a-z])(?={_BASE64}*[A-Z])"
        rf"(?={_BASE64}*[0-9])({_BASE64}+={{0,2}})",
    ),
    SecretRule(
        "account",
        "identifier",
        _build_setting_pattern(
            "user(?:_?name|_?id)?|login|uid|(?:client|app|key)_?id|account_?(?:name|sid)"
        ),
        _ASSIGNMENT_OPERATORS,
    ),
    SecretRule(
        "url_user", "identifier", r"://([\w.%+-]{1,128})(?=:[^\s/@]{1,256}@)", ("://",)
    ),
    SecretRule("session_access", "identifier", "(ASIA[A-Z0-9]{16,})", ("ASIA",)),
    SecretRule(
        "host",
        "endpoint",
        _build_setting_pattern("host(?:name)?|server|endpoint") + _NO_SCHEME,
        _ASSIGNMENT_OPERATORS,
    ),
    SecretRule(
        "url", "endpoint", r"://(?:[^\s/@]{1,400}@)?([\w.-]+(?::\d+)?)", ("://",)
    ),
    SecretRule(
        "address",
        "endpoint",
        r"(\d(?<![\w.]\d)\d{0,2}(?:\.\d{1,3}){3}(?::\d{1,5})?)(?!\.?\w)",
    ),
)

# The `kind` reported for a match whose value is shorter than its rule's `sure_length`.
SHORT_VALUE = "short_value"

_PARAGRAPH_BREAK = r"\n[\x20\t\r]*\n"


def find_secrets(docs_df: DataFrame, reach: int = PROXIMITY_WINDOW) -> DataFrame:
    """Return `doc_id` and `spans`, an array of findings (`kind`, `start`, `end`), per document.

    A span covers the full match, in code points with an exclusive end. Matches of the same rule are
    leftmost and non-overlapping; matches of different rules may overlap. Spans are sorted by start,
    then by `SECRET_RULES` order, and a text without findings gets an empty array. Complementary
    matches must have non-overlapping values and be at most `reach` characters apart, with no blank
    line between them.
    """
    span = F.struct("start", "number", "kind", "end")
    spans_df = (
        _findings(docs_df, reach)
        .groupBy("row_key")
        .agg(F.collect_list(span).alias("spans"))
    )
    spans = F.transform(
        F.array_sort(F.coalesce("spans", F.array())),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    joined_df = docs_df.select(doc_id(), row_key()).join(
        stage_as_parquet(spans_df), "row_key", "left"
    )
    return joined_df.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs_df: DataFrame, reach: int = PROXIMITY_WINDOW, mask: str = MASK
) -> DataFrame:
    """Replace the value of every finding in `text` with `mask`.

    Overlapping or adjacent values share one mask. Null texts and texts without findings are unchanged.
    """
    offset_window = Window.partitionBy("row_key").orderBy("value_byte", "end_byte")
    masked_until = F.max("end_byte").over(
        offset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    unmasked_range = F.struct(
        F.coalesce("masked_until", F.lit(0)).alias("low"), F.col("value_byte")
    )
    is_gap = F.expr("masked_until IS NULL OR masked_until < value_byte")
    unmasked_ranges_df = (
        _findings(docs_df, reach)
        .withColumn("masked_until", masked_until)
        .groupBy("row_key")
        .agg(
            F.array_sort(F.collect_list(F.when(is_gap, unmasked_range))).alias(
                "stretches"
            ),
            F.max("end_byte").alias("tail"),
        )
    )
    # Slicing by byte offset takes constant time; character offsets require a scan from the start.
    text_bytes = F.make_valid_utf8("text").cast("binary")
    keyed_df = docs_df.select(
        row_key(), F.struct("*").withField("text", text_bytes).alias("row")
    )
    unmasked_parts = F.expr(
        "array_append("
        " transform(stretches, s -> string(substr(row.text, s.low + 1, s.value_byte - s.low))),"
        " string(substr(row.text, tail + 1)))"
    )
    redacted_text = F.coalesce(
        F.array_join(unmasked_parts, mask), F.col("row.text").cast("string")
    )
    redacted_row = F.col("row").withField("text", redacted_text).alias("row")
    return (
        keyed_df.join(stage_as_parquet(unmasked_ranges_df), "row_key", "left")
        .select(redacted_row)
        .select("row.*")
    )


def _lookup_by_rule(
    value_fn: Callable[[SecretRule], Column | str | int | None],
) -> Column:
    """Return `value_fn(rule)` for the rule whose `SECRET_RULES` index is in the `number` column."""
    cases = (
        F.when(F.col("number") == i, value_fn(rule))
        for i, rule in enumerate(SECRET_RULES)
    )
    return F.coalesce(*cases)


def _find_candidate_matches(docs_df: DataFrame) -> DataFrame:
    """Return one row per match, with its offsets and paragraph index (`scope`).

    Spark's regex extraction returns matches without their offsets. Splitting on the same pattern
    gives the gaps between matches, and a running sum of gap and match lengths recovers the offsets.
    """

    def extract_matches(rule: SecretRule) -> Column:
        contains_hint = reduce(
            operator.or_, (F.col("text").contains(hint) for hint in rule.hints)
        )
        return F.when(
            contains_hint, F.regexp_extract_all("text", F.lit(rule.pattern), 0)
        )

    def measure_segment(segment: Column) -> Column:
        gap = segment["gaps"]
        match = segment["matches"]
        value = segment["values"]
        return F.struct(
            (F.length(gap) + F.length(match)).alias("chars"),
            (F.octet_length(gap) + F.octet_length(match)).alias("bytes"),
            F.regexp_count(gap, F.lit(_PARAGRAPH_BREAK)).alias("breaks"),
            F.length(match).alias("match_chars"),
            F.length(value).alias("value_chars"),
            F.octet_length(value).alias("value_bytes"),
        )

    all_matches = F.posexplode(F.array(*map(extract_matches, SECRET_RULES))).alias(
        "number", "matches"
    )
    gaps = F.slice(
        _lookup_by_rule(lambda rule: F.split("text", rule.pattern)),
        1,
        F.size("matches"),
    )
    values = _lookup_by_rule(
        lambda rule: F.regexp_extract_all("text", F.lit(rule.pattern), 1)
    )
    segments = F.arrays_zip(gaps.alias("gaps"), "matches", values.alias("values"))
    lengths_df = (
        docs_df.select(row_key(), text_or_empty())
        .select("row_key", "text", all_matches)
        .filter("size(matches) > 0")
        .select(
            "row_key", "number", F.transform(segments, measure_segment).alias("steps")
        )
        .dropDuplicates(["row_key", "number"])
        .select("row_key", "number", F.posexplode("steps").alias("nth", "step"))
        .select("row_key", "number", "nth", "step.*")
    )
    cumulative_window = Window.partitionBy("row_key", "number").orderBy("nth")
    offsets_df = lengths_df.withColumns(
        {
            "end": F.sum("chars").over(cumulative_window),
            "end_byte": F.sum("bytes").over(cumulative_window),
            "scope": F.sum("breaks").over(cumulative_window),
        }
    )
    is_high_confidence = F.col("value_chars") >= _lookup_by_rule(
        lambda rule: rule.sure_length
    )
    return offsets_df.select(
        "row_key",
        "scope",
        "number",
        F.when(~is_high_confidence, SHORT_VALUE)
        .otherwise(_lookup_by_rule(lambda rule: rule.name))
        .alias("kind"),
        _lookup_by_rule(lambda rule: rule.role == "secret").alias("is_secret"),
        F.coalesce(is_high_confidence, F.lit(False)).alias("is_sure"),
        F.expr("end - match_chars AS start"),
        F.expr("end - value_chars AS value_start"),
        "end",
        F.expr("end_byte - value_bytes AS value_byte"),
        "end_byte",
    )


def _findings(docs_df: DataFrame, reach: int) -> DataFrame:
    """Return high-confidence matches, plus low-confidence ones with a complementary match nearby.

    The range join uses bins of `reach` characters, so each candidate is compared only with its
    neighbours, regardless of how many candidates the paragraph contains.
    """
    if reach < 1:
        raise ValueError("reach must be positive")

    def explode_bins(padding: int) -> Column:
        low = F.col("start") - padding
        high = F.col("end") + padding
        return F.explode(F.sequence(F.floor(low / reach), F.floor(high / reach)))

    candidates_df = stage_as_parquet(_find_candidate_matches(docs_df))
    low_confidence_df = (
        candidates_df.filter("NOT is_sure")
        .withColumn("cell", explode_bins(0))
        .alias("weak")
    )
    neighbours_df = candidates_df.withColumn("cell", explode_bins(reach)).alias("other")
    join_condition = F.expr(
        "weak.row_key = other.row_key AND weak.scope = other.scope AND weak.cell = other.cell"
        " AND weak.is_secret != other.is_secret"
        " AND (weak.end <= other.value_start OR other.end <= weak.value_start)"
        f" AND greatest(weak.start - other.end, other.start - weak.end) <= {reach}"
    )
    confirmed_df = (
        low_confidence_df.join(neighbours_df, join_condition, "left_semi")
        .drop("cell")
        .distinct()
    )
    return candidates_df.filter("is_sure").unionByName(confirmed_df)
