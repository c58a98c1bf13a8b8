"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafsift.operators.lookup import Lookup

ROWS_PER_SLICE = 256

# Cap the number of salted keys to bound the broadcast size. Any key beyond the cap accounts for
# less than 1 / _MAX_SALTED_KEYS of the rows and is joined without salting.
_MAX_SALTED_KEYS = 10_000


def text_or_empty() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Return a compact, non-null key that is equal for rows with the same `doc_id` and text."""
    hashes = F.xxhash64(doc_id()).alias("id_hash"), F.xxhash64(text_or_empty()).alias(
        "text_hash"
    )
    return F.struct(*hashes).alias("row_key")


def get_num_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured shuffle partition count, which is assumed to scale with data size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def mark_trusted(docs_df: DataFrame, trusted_df: DataFrame) -> DataFrame:
    """Return each document's `text` and `is_trusted`, true if its `doc_id` is in `trusted_df`."""
    trusted_lookup = Lookup(
        trusted_df.select(doc_id(), F.lit(True).alias("listed")).distinct()
    )
    joined_df = trusted_lookup.join(
        docs_df.select(doc_id(), text_or_empty()), ["doc_id"], "left"
    )
    return joined_df.select("text", F.col("listed").isNotNull().alias("is_trusted"))


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    salt_by: str,
    key_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Inner join on `join_key`, salting hot keys to handle arbitrary skew in `left_df`.

    For each hot key, left rows are salted by a hash of `salt_by` and right rows are replicated for
    every salt. `key_counts_df` provides `n_rows` per key and is computed from `left_df` if omitted.
    """
    if key_counts_df is None:
        key_counts_df = left_df.groupBy(join_key).agg(F.count("*").alias("n_rows"))
    required_salts = F.least(
        F.ceil(F.col("n_rows") / ROWS_PER_SLICE),
        F.lit(4 * get_num_shuffle_partitions(left_df)),
    )
    hot_keys_df = F.broadcast(
        key_counts_df.filter(F.col("n_rows") > ROWS_PER_SLICE)
        .orderBy(F.desc("n_rows"), join_key)
        .limit(_MAX_SALTED_KEYS)
        .select(join_key, required_salts.alias("_slices"))
    )
    n_salts = F.coalesce("_slices", F.lit(1))
    salted_df = left_df.join(hot_keys_df, join_key, "left").withColumn(
        "_slice", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    replicated_df = right_df.join(hot_keys_df, join_key, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_slices")
        .join(replicated_df.drop("_slices"), [join_key, "_slice"])
        .drop("_slice")
    )


def select_rows_by_key(
    docs_df: DataFrame, keys_df: DataFrame, key: Column | None = None
) -> DataFrame:
    """Return one row of `docs_df` for each `row_key` in `keys_df`.

    `key` is the key expression and defaults to `row_key()`. Ties between rows with the same key are
    broken deterministically by their values, regardless of row order.
    """
    key = row_key() if key is None else key.alias("row_key")
    keyed_df = docs_df.select(key, F.struct("*").alias("row"))
    deduped_df = keyed_df.groupBy("row_key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return deduped_df.join(keys_df.select("row_key"), "row_key", "left_semi").select(
        "row.*"
    )
