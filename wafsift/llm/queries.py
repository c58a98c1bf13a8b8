"""Predefined queries that run each corpus operator on a data directory's full `documents` table.

Trusted documents are those with `quality = 1` in the `labels` table. Vocabularies are loaded from
`tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wafsift.concurrency import ensure_min_partitions
from wafsift.llm import bpe
from wafsift.llm.exact_duplicates import find_exact_duplicates
from wafsift.llm.language_id import identify_languages, train_language_filters
from wafsift.llm.near_duplicates import SimilarityParameters, find_near_duplicates
from wafsift.llm.packing import split_into_pieces, pack
from wafsift.llm.perplexity import classify_quality
from wafsift.llm.quality_rules import apply_quality_rules, fit_log_ratios
from wafsift.llm.secret_scan import SECRET_RULES, find_secrets
from wafsift.llm.token_counts import count_section_tokens
from wafsift.llm.toxicity import score_toxicity, train_toxicity
from wafsift.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 0

# DuckDB SQL equivalent of `exact_duplicate_groups`.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept,
       sha256(text) AS text_sha256
FROM normalized
WINDOW copies AS (PARTITION BY text)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence and add an `ids_crc32` checksum."""
    vocabulary = Vocabulary.from_tokenizer_file(
        _tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    pieces = split_into_pieces(docs, vocabulary, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> Path:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(tokenizer_dir, filename)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def _read_trusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter("quality = 1")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, modulo `n_folds`, is `fold`; false for nulls."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on trusted documents and bucket it per language."""
    return classify_quality(
        _read_documents(spark, data_dir), _read_trusted_labels(spark, data_dir)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80% Jaccard threshold on four-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityParameters(shingle_words=4)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(5, 0)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that pass the rules and log-ratio threshold."""
    docs = _read_documents(spark, data_dir)
    return apply_quality_rules(
        docs, fit_log_ratios(docs, _read_trusted_labels(spark, data_dir))
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence id and offset."""
    return pack(
        build_token_pieces(_read_documents(spark, data_dir), tokenizer_dir).drop("ids")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are exact duplicates after whitespace normalization."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's detected secrets as `kind:start:end`.

    The counts and the digest cover only the high-confidence secret kinds.
    """

    def format_spans(spans: Column | str) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *map(span.getField, fields))
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    high_confidence_kinds = [rule.name for rule in SECRET_RULES if rule.sure_length]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def line_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, in total and per line."""
    vocabulary = Vocabulary.from_tokenizer_file(
        _tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return count_section_tokens(_read_documents(spark, data_dir), vocabulary)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_rank_file(_tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.encode(
        _read_documents(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
