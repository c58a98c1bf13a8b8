"""Lookup joins that choose a join strategy from the lookup table's measured size."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from wafsift.session import broadcast_limit, rows_per_task, stream_salts
from wafsift.sources.workspace import materialize, materialize_with_metrics

_ROW_OVERHEAD_BYTES = 16

# Salt only this many of the most frequent keys, to bound the broadcast list of skewed keys. Any
# other key accounts for less than 1/10,000 of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 4096

# The Bloom filter uses eight bits per key, capped at 8 MB (each word is a row of two longs).
_KEYS_PER_WORD = 8
_MOST_WORDS = 2**19


def _byte_size_sql(name: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's in-row size in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(_byte_size_sql(f"{name}.`{f.name}`", f.dataType) for f in data_type),
            ]
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return f"coalesce(16L * size({name}) + octet_length(to_json({name})), 0)"
    if isinstance(data_type, StringType):
        return f"16L + coalesce(octet_length({name}), 0)"
    return "8"


class Lookup:
    """The smaller side of one or more equi-joins, materialized and sized once.

    If it fits within both `spark.wafsift.broadcastBytes` and `max_bytes`, it is broadcast to avoid
    shuffling the large side. Otherwise both sides are shuffled and the large side's skewed keys are
    salted. Additional named aggregates are computed in the same pass and stored in `measures`.
    """

    def __init__(self, df: DataFrame, max_bytes: float = math.inf, **measures: Column):
        field_sizes = (
            _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
        )
        size = F.expr(
            f"coalesce(sum({_ROW_OVERHEAD_BYTES}L + {' + '.join(field_sizes)}), 0)"
        )
        self.rows, self.measures = materialize_with_metrics(df, size=size, **measures)
        self.is_small = self.measures["size"] <= min(
            max_bytes, broadcast_limit(df.sparkSession)
        )

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Equi-join `df` to the lookup table on `keys`, with an optional extra `condition`.

        `how` is `inner`, `left`, `left_semi` or `left_anti`. Apart from the join keys, which appear
        once in the result, the two sides must not share column names.
        """
        if self.is_small:
            return _join(df, F.broadcast(self.rows), keys, how, condition)
        if df.isStreaming:
            salted, replicas = _salt(
                df, self.rows, F.lit(stream_salts(df.sparkSession))
            )
        else:
            salted, replicas = _salt_skewed_keys(df, self.rows, keys)
        return _join(
            salted, replicas.hint("merge"), [*keys, "_salt"], how, condition
        ).drop("_salt")


class KeyBloomFilter:
    """A bounded-size Bloom filter on `keys` that drops most non-matching rows before a shuffle."""

    def __init__(self, keys: DataFrame, n_keys: int):
        # Cast to the key types first, since equal numbers of different types hash differently.
        key_hash = F.xxhash64(
            *(F.col(f"`{f.name}`").try_cast(f.dataType) for f in keys.schema)
        )
        bits = (
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), F.hash(key_hash, F.lit(seed))
            )
            for seed in range(3)
        )
        word_index = F.pmod(
            key_hash, F.lit(min(n_keys // _KEYS_PER_WORD + 1, _MOST_WORDS))
        )
        mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
        words = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._words = materialize(words)
        self._is_set = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return df.join(F.broadcast(self._words), self._is_set, "left_semi")


def _join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [F.expr(f"`{key}` = `{alias}`") for key, alias in aliases.items()]
    if condition is not None:
        predicates.append(condition)
    joined = df.join(
        lookup.withColumnsRenamed(aliases), reduce(operator.and_, predicates), how
    )
    return joined.drop(*aliases.values())


def _salt(
    df: DataFrame, lookup: DataFrame, n_salts: Column
) -> tuple[DataFrame, DataFrame]:
    """Distribute `df` across `n_salts` values of `_salt` and replicate `lookup` for each.

    Salting by input partition ID spreads even identical rows and is stable across task retries.
    """
    return (
        df.withColumn("_salt", F.spark_partition_id() % n_salts),
        lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )


def _salt_skewed_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Salt both sides, giving each join key one salt per `rows_per_task` rows it has in `df`."""
    required_salts = F.ceil(F.count("*") / rows_per_task(df.sparkSession))
    skewed_keys = F.broadcast(
        materialize(
            df.groupBy(*keys)
            .agg(required_salts.alias("_salts"))
            .filter("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(_MAX_SALTED_KEYS)
            .select(F.struct(*keys).alias("_busy_key"), "_salts")
        )
    )
    n_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(_MAX_SALTS)).cast("int")
    is_skewed = F.struct(*keys) == F.col("_busy_key")
    df, lookup = (side.join(skewed_keys, is_skewed, "left") for side in (df, lookup))
    return [side.drop("_busy_key", "_salts") for side in _salt(df, lookup, n_salts)]


def with_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each group's aggregate columns to its rows. Empty `keys` means one global group."""
    if keys:
        return Lookup(aggregates).join(df, keys)
    global_row = aggregates.first()
    return df.withColumns(
        {f.name: F.lit(global_row[f.name]).cast(f.dataType) for f in aggregates.schema}
    )
