"""Quality filtering by perplexity under a language model trained on trusted text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafsift.llm.blocks import group_into_blocks, deserialize_table
from wafsift.llm.frames import doc_id, mark_trusted, text_or_empty
from wafsift.llm.kneser_ney import KneserNeyModel, extract_ngrams
from wafsift.llm.texts import segment_sums, count_values
from wafsift.operators.lookup import Lookup
from wafsift.sources.workspace import stage_as_parquet

# Log perplexities are rounded to this many decimal places before computing quantiles. This limits
# each language's histogram to a few thousand bins, regardless of its document count.
_LOG_DIGITS = 3


def compute_perplexities(
    docs: DataFrame, model: KneserNeyModel, block_bytes: int = 32 << 20
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_bytes` and per-byte `perplexity` for every document.

    Distinct n-grams are extracted from each block of documents. Each distinct n-gram in the corpus
    is joined with the model's counts once, and the probabilities are joined back to the blocks.
    End-of-text counts as one symbol, so perplexity is also defined for empty texts.
    """
    order = model.order

    def extract_block_ngrams(block: pa.Table) -> pa.Table:
        batches = deserialize_table(block["docs"][0]).to_batches()
        ngrams = count_values(
            extract_ngrams(batch["text"], order)[0] for batch in batches
        )["gram"]
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(ngrams)), "gram": ngrams}
        )

    def score_block(block: pa.Table, cost_table: pa.Table) -> pa.Table:
        lookup_ngrams = cost_table["gram"].combine_chunks()
        costs = cost_table["cost"].to_numpy()
        scored_batches = []
        for batch in deserialize_table(block["docs"][0]).to_batches():
            ngrams, bounds = extract_ngrams(batch["text"], order)
            indices = pc.index_in(ngrams, lookup_ngrams).to_numpy(zero_copy_only=True)
            n_symbols = np.diff(bounds)
            perplexity = np.exp(
                segment_sums(costs[indices], bounds, np.float64) / n_symbols
            )
            columns = [batch["doc_id"], batch["lang"], n_symbols - 1, perplexity]
            scored_batches.append(
                pa.record_batch(columns, ["doc_id", "lang", "n_bytes", "perplexity"])
            )
        return pa.Table.from_batches(scored_batches)

    input_df = docs.select(
        doc_id(), F.col("lang").cast("string").alias("lang"), text_or_empty()
    )
    blocks = group_into_blocks(input_df, ["docs"], lambda block: [block], block_bytes)
    block_ngrams = blocks.applyInArrow(extract_block_ngrams, "block long, gram long")
    ngram_costs = model.probabilities(block_ngrams.select("gram").distinct()).select(
        "gram", (-F.log("probability")).cast("float").alias("cost")
    )
    return blocks.cogroup(
        block_ngrams.join(ngram_costs.hint("merge"), "gram").groupBy("block")
    ).applyInArrow(
        score_block, "doc_id long, lang string, n_bytes long, perplexity double"
    )


def bucket_by_language(
    scored_df: DataFrame,
    quantiles: tuple[float, float] = (1 / 3, 2 / 3),
    tolerance: float = 1.25,
) -> DataFrame:
    """Add `bucket`, `threshold` and `kept` to the output of `compute_perplexities`.

    Two per-language quantiles split documents into `head`, `middle` and `tail`; ties go to the
    lower-perplexity bucket. A document is kept if its perplexity is at most `tolerance` times the
    upper quantile. A tolerance of 1 drops the whole tail; the default keeps tail documents close
    to the cutoff, so nothing is dropped from a clean corpus. A null `lang` is treated as its own
    language. Empty texts are excluded from the quantiles, assigned to `tail` and not kept.
    """
    scored_df = stage_as_parquet(scored_df).withColumn("language", F.struct("lang"))
    log_perplexity = F.when(
        F.col("n_bytes") > 0, F.round(F.log("perplexity"), _LOG_DIGITS)
    )
    cutoffs = scored_df.groupBy("language").agg(
        F.percentile(log_perplexity, list(quantiles)).alias("limits")
    )
    lower = F.col("limits")[0]
    upper = F.col("limits")[1]
    log_threshold = upper + float(np.log(tolerance))
    bucket = (
        F.when(log_perplexity <= lower, "head")
        .when(log_perplexity <= upper, "middle")
        .otherwise("tail")
    )
    is_kept = F.coalesce(log_perplexity <= log_threshold, F.lit(False))
    return (
        Lookup(cutoffs)
        .join(scored_df, ["language"])
        .withColumns(
            {"bucket": bucket, "threshold": F.exp(log_threshold), "kept": is_kept}
        )
        .drop("language", "limits")
    )


def classify_quality(docs: DataFrame, trusted: DataFrame, order: int = 5) -> DataFrame:
    """Train on all documents whose `doc_id` is in `trusted`, then score and bucket every document.

    Without trusted text, all perplexities are 256 and every non-empty text is kept.
    """
    model = KneserNeyModel.train(
        mark_trusted(docs, trusted).filter("is_trusted"), order
    )
    return bucket_by_language(compute_perplexities(docs, model))
