"""Small test corpora. All words, toxic terms and credentials are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "row row_key block partition gram node root bucket kept score prediction keep_id n_rows"
    " length spans tail sections is_trusted listed toxic ids _slice"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "a row without an id"),
    (None, None),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9004, "another text under that id"),
    (-9005, "Ünï😀cödé 漢字 é İß \x00\x1c it's <|endoftext|> 12³\r\n\n  x "),
    (9006, " ".join(f"w{n % 7001}x{n % 13}" for n in range(150_000))),
    (9007, "z" * 70_000),
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ke lo mi nu ra se to"
) -> str:
    """Generate sentences of random words built from `syllables`."""
    rng = random.Random(seed)
    parts = syllables.split()
    words = ("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words))
    return " ".join(word + "." * (n % 9 == 8) for n, word in enumerate(words))


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create documents from (doc_id, text[, lang]) rows, adding columns to test name collisions."""
    docs = make_df(spark, rows, "doc_id bigint, text string, lang string")
    return docs.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    ).repartition(partitions)


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching `tests.builders.collect_sorted`."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def min_non_null(ids) -> int | None:
    return min((i for i in ids if i is not None), default=None)
