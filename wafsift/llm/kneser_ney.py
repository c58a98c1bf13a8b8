"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998), stored as a Spark table.

The model is byte-level, so it needs no tokenizer and has no out-of-vocabulary words in any script.
Each n-gram is packed into a little-endian integer whose highest byte is predicted from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.llm.texts import TextBuffer, rebatch_by_text_bytes, count_values
from wafsift.sources.workspace import stage_as_parquet

# Start padding and end-of-text marker. Neither byte occurs in valid UTF-8.
START, END = b"\xfe", b"\xff"

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Tables up to this order have at most 256 rows of 256 counts, so they are broadcast.
_MAX_SMALL_ORDER = 2


def extract_ngrams(column: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end marker, along with their per-text bounds."""
    return TextBuffer.of(column).padded(START * (order - 1), END).byte_grams(order)


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate one order's three discounts from the numbers of n-grams seen one to four times."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class KneserNeyModel:
    """Byte n-gram model. `contexts` has one row of next-byte counts per order and context."""

    order: int
    contexts: DataFrame
    discounts: dict[int, tuple[float, ...]]

    @classmethod
    def train(cls, texts_df: DataFrame, order: int = 5) -> KneserNeyModel:
        """Train the model by counting every n-gram in the `text` column, without pruning.

        Lower orders use continuation counts: the number of distinct bytes that precede an n-gram.
        With no training text, the model assigns each byte a uniform probability of 1/256.
        """
        if not 1 <= order <= 7:
            raise ValueError("order must be from 1 to 7")

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                ngrams = (
                    extract_ngrams(chunk["text"], order)[0]
                    for chunk in rebatch_by_text_bytes([batch])
                )
                yield from count_values(ngrams).to_batches()

        partial_counts_df = texts_df.select("text").mapInArrow(
            count_ngrams, "gram long, n long"
        )
        counts_by_order = {
            order: partial_counts_df.groupBy("gram").agg(F.sum("n").alias("n"))
        }
        for length in range(order - 1, 0, -1):
            suffix = F.shiftright("gram", 8).alias("gram")
            counts_by_order[length] = (
                counts_by_order[length + 1].groupBy(suffix).agg(F.count("n").alias("n"))
            )
        symbol_count_dfs = (
            counts_df.select(
                F.lit(length).alias("length"),
                (F.col("gram") % 256 ** (length - 1)).alias("context"),
                F.shiftright("gram", 8 * (length - 1)).alias("symbol"),
                "n",
            )
            for length, counts_df in counts_by_order.items()
        )
        contexts_df = stage_as_parquet(
            reduce(DataFrame.union, symbol_count_dfs)
            .groupBy("length", "context")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("symbol", "n"))).alias(
                    "counts"
                ),
                F.sum("n").alias("total"),
                *(F.count_if(F.col("n") == n).alias(f"n{n}") for n in (1, 2, 3, 4)),
            )
        )
        counts_of_counts = (
            contexts_df.groupBy("length").sum("n1", "n2", "n3", "n4").collect()
        )
        return cls(
            order,
            contexts_df,
            {
                length: estimate_discounts(*counts)
                for length, *counts in counts_of_counts
            },
        )

    def probabilities(self, ngrams_df: DataFrame) -> DataFrame:
        """Return each `gram` and the `probability` of its last byte, using one join per order.

        Deduplicate `ngrams_df` first so that the alphabet size bounds the rows per join key.
        """
        scored_df = ngrams_df.select("gram", F.lit(1 / 256).alias("probability"))
        symbol = F.shiftright("gram", 8 * (self.order - 1))
        for length, (d1, d2, d3) in sorted(self.discounts.items()):
            contexts_df = self.contexts.filter(F.col("length") == length)
            if length <= _MAX_SMALL_ORDER:
                contexts_df = F.broadcast(contexts_df)
            context = F.shiftright("gram", 8 * (self.order - length)) % 256 ** (
                length - 1
            )
            n = F.try_element_at("counts", symbol)
            discounted_count = F.coalesce(
                n - F.when(n == 1, d1).when(n == 2, d2).otherwise(d3), F.lit(0.0)
            )
            backoff_mass = (
                d3 * F.size("counts")
                + (d1 - d3) * F.col("n1")
                + (d2 - d3) * F.col("n2")
            )
            interpolated = (
                discounted_count + backoff_mass * F.col("probability")
            ) / F.col("total")
            scored_df = (
                scored_df.withColumn("context", context)
                .join(contexts_df, "context", "left")
                .select(
                    "gram", F.coalesce(interpolated, "probability").alias("probability")
                )
            )
        return scored_df
