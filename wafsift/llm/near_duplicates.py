"""Near-duplicate detection by Jaccard similarity of word shingle sets.

1. Documents with identical shingle sets are deduplicated into one node, so extra copies add no
   comparisons.
2. MinHash LSH buckets the nodes by signature band. Each node is compared only with its bucket's
   centre, which yields at most one candidate pair per node and band.
3. This star graph misses pairs that are similar to each other but not to the centre. Buckets that
   still span several components are resolved exactly by prefix filtering on the rarest shingles.

Every edge is verified against the full shingle sets, and bucket sizes are not capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wafsift.llm.components import connected_components
from wafsift.llm.frames import (
    doc_id,
    select_rows_by_key,
    row_key,
    salted_join,
    text_or_empty,
)
from wafsift.llm.minhash import (
    band_keys,
    generate_probe_orders,
    build_shingle_sets,
    compute_signatures,
)
from wafsift.llm.texts import (
    SLICE_BYTES,
    TextBuffer,
    slice_by_size,
    rebatch_by_text_bytes,
)
from wafsift.sources.workspace import stage_as_parquet

_PREFIX_ENTRY_COLUMNS = ["shingle", "node", "size", "largest_partner", "shared_part"]

# Predicates that select the star centres for each prefix shingle. The first pass uses the hub, the
# node with the highest fraction of shared shingles, which merges most remaining nodes into one
# component. The second uses every node still outside the shingle's main component, so all possible
# edges are checked.
_IS_HUB = "node = hub"
_IS_OUTSIDE_MAIN_COMPONENT = "root != main_root"


@dataclass(frozen=True)
class SimilarityParameters:
    """Shingle size in words, minimum Jaccard similarity in percent, and LSH banding parameters.

    Two sets with similarity s share no bucket with probability (1 - s ** band_rows) ** bands. With
    the defaults, that is 3 in a million at 80 percent and less than 1 in a trillion at 90 percent.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent from 1 to 100")


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityParameters = SimilarityParameters()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every document.

    `component_id` is the minimum `doc_id` in the connected component, and the document with that
    id is kept. Texts without words never match. Null ids sort last, and rows with the same id
    within a component get the same `kept` value.
    """
    return _assign_duplicate_groups(docs, similarity).drop("row_key", "root")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityParameters = SimilarityParameters()
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per component, keeping one with the lowest `doc_id`."""
    kept_df = _assign_duplicate_groups(docs, similarity).filter("kept")
    singleton_key = F.when(F.col("n_shingles") == 0, F.col("row_key")).alias("alone")
    return select_rows_by_key(
        docs,
        kept_df.groupBy("root", singleton_key).agg(F.min("row_key").alias("row_key")),
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityParameters
) -> DataFrame:
    sketches = stage_as_parquet(_compute_sketches(docs, similarity))
    distinct_sets = stage_as_parquet(
        sketches.groupBy("n_shingles", "set_id")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("n_rows"),
            F.min("row_key").alias("row_key"),
            F.first("buckets").alias("buckets"),
        )
        .orderBy("n_shingles", "set_id")
        .withColumn("node", F.monotonically_increasing_id())
    )
    set_roots = _with_root(
        distinct_sets, _find_components(docs, distinct_sets, similarity)
    )
    set_roots = stage_as_parquet(
        set_roots.select("set_id", "root", "first_id", "n_rows")
    )
    components = stage_as_parquet(
        set_roots.groupBy("root").agg(
            F.min("first_id").alias("first_id"), F.sum("n_rows").alias("n_rows")
        )
    )
    joined_df = salted_join(
        sketches, set_roots.select("set_id", "root"), "set_id", "doc_id", set_roots
    )
    joined_df = salted_join(joined_df, components, "root", "doc_id", components)
    component_id = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(
        F.col("doc_id")
    )
    return joined_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "row_key",
        "root",
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityParameters) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set hash and LSH buckets."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = generate_probe_orders(similarity.bands * similarity.band_rows)
        for batch in rebatch_by_text_bytes(batches):
            shingles, bounds = build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            columns = {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_shingles": np.diff(bounds),
                "set_id": [
                    xxhash.xxh3_128_digest(s) for s in np.split(shingles, bounds[1:-1])
                ],
                "buckets": list(
                    band_keys(
                        compute_signatures(shingles, bounds, probes), similarity.bands
                    )
                ),
            }
            yield pa.record_batch(columns)

    input_df = docs.select(doc_id(), row_key(), text_or_empty())
    sketch_ddl = "n_shingles long, set_id binary, buckets array<long>"
    return input_df.mapInArrow(
        sketch_batches, f"{input_df.drop('text').schema.toDDL()}, {sketch_ddl}"
    )


def _build_star_edges(distinct_sets: DataFrame) -> DataFrame:
    """Return an edge from each `bucket`'s `centre` to every other `node` in the bucket.

    The centre is the member whose buckets are largest overall. Among edited copies, that is the one
    closest to their common source, so it matches more of them than any other member.
    """
    members = distinct_sets.filter("n_shingles > 0").select(
        "node", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("n_rows"))
    bucket_sizes = stage_as_parquet(bucket_sizes.filter("n_rows > 1"))
    centrality = F.sum(F.round(1000 * F.log("n_rows"))).over(Window.partitionBy("node"))
    collisions = salted_join(members, bucket_sizes, "bucket", "node", bucket_sizes)
    collisions = stage_as_parquet(
        collisions.select("bucket", "node", centrality.alias("company"))
    )
    centre = F.max_by("node", F.struct("company", -F.col("node"))).alias("centre")
    centres = collisions.groupBy("bucket").agg(centre)
    star_edges = salted_join(
        collisions.drop("company"), centres, "bucket", "node", bucket_sizes
    )
    return stage_as_parquet(star_edges.filter("node != centre"))


def _find_components(
    docs: DataFrame, distinct_sets: DataFrame, similarity: SimilarityParameters
) -> DataFrame:
    """Return the `node` and component `root` of each shingle set with a verified edge."""
    star_edges = _build_star_edges(distinct_sets)
    candidate_nodes = star_edges.select(
        F.explode(F.array("node", "centre")).alias("node")
    ).distinct()
    candidate_keys = distinct_sets.join(candidate_nodes, "node").select(
        "row_key", "node"
    )
    texts = docs.select(row_key(), text_or_empty()).dropDuplicates(["row_key"])
    texts = stage_as_parquet(
        texts.join(candidate_keys, "row_key").select("node", "text")
    )

    candidate_pairs = stage_as_parquet(star_edges.select("centre", "node").distinct())
    roots = connected_components(_verify_candidates(candidate_pairs, texts, similarity))
    entries = stage_as_parquet(
        _build_prefix_index(
            texts.join(_find_unresolved_nodes(star_edges, roots), "node"), similarity
        )
    )
    for centre_predicate in (_IS_HUB, _IS_OUTSIDE_MAIN_COMPONENT):
        entries = _filter_prefix_entries(
            _with_root(entries.select(_PREFIX_ENTRY_COLUMNS), roots)
        )
        if entries.isEmpty():
            break
        new_edges = stage_as_parquet(
            _verify_candidates(
                _generate_candidate_pairs(entries, centre_predicate), texts, similarity
            )
        )
        if not new_edges.isEmpty():
            roots = connected_components(roots.union(new_edges))
    return roots


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityParameters
) -> DataFrame:
    """Return the (`centre`, `node`) pairs whose exact Jaccard similarity meets the threshold."""

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= similarity.percent * (len(left) + len(right) - overlap)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(
                TextBuffer.of(batch["text"]).bounds
                + TextBuffer.of(batch["centre_text"]).bounds
            )
            for chunk in (
                batch[row_slice] for row_slice in slice_by_size(sizes, SLICE_BYTES)
            ):
                encoded_texts = pa.concat_arrays(
                    [chunk["text"], chunk["centre_text"]]
                ).dictionary_encode()
                shingles, bounds = build_shingle_sets(
                    encoded_texts.dictionary, similarity.shingle_words
                )
                shingle_sets = np.split(shingles, bounds[1:-1])
                index_pairs = encoded_texts.indices.to_numpy().reshape(2, -1).T
                is_match = [
                    meets_threshold(shingle_sets[i], shingle_sets[j])
                    for i, j in index_pairs
                ]
                yield chunk.select(["centre", "node"]).filter(is_match)

    centre_texts = texts.toDF("centre", "centre_text")
    pairs = salted_join(candidates.join(texts, "node"), centre_texts, "centre", "node")
    return pairs.mapInArrow(verify_batches, "centre long, node long")


def _find_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur in multiple components, with their count `n_rows`."""
    spans_components = (F.min("root") != F.max("root")).alias("spans")
    key_counts = df.groupBy(key).agg(F.count("*").alias("n_rows"), spans_components)
    return stage_as_parquet(key_counts.filter("spans").drop("spans"))


def _find_unresolved_nodes(star_edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `node` and `root` for nodes that share a bucket with a node in another component."""
    members = _with_root(star_edges, roots)
    unresolved_buckets = _find_cross_component_keys(members, "bucket")
    return (
        salted_join(members, unresolved_buckets, "bucket", "node", unresolved_buckets)
        .select("node", "root")
        .distinct()
    )


def _filter_prefix_entries(prefixes: DataFrame) -> DataFrame:
    """Keep prefix entries that could still connect two components, adding `hub` and `main_root`.

    Applies the prefix and positional filters of Xiao et al. (2008). Documents that only share a
    passage are pruned, because their rarest shingles are unique to them.
    """
    hub_priority = F.struct("shared_part", "node")
    shingle_stats = stage_as_parquet(
        prefixes.groupBy("shingle", "root")
        .agg(
            F.count("*").alias("n"),
            F.min("size").alias("size"),
            F.max(hub_priority).alias("best"),
        )
        .groupBy("shingle")
        .agg(
            F.max("best")["node"].alias("hub"),
            F.max_by("root", "n").alias("main_root"),
            F.min("size").alias("smallest"),
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_roots"),
        )
        .filter("n_roots > 1")
    )
    entries = salted_join(prefixes, shingle_stats, "shingle", "node", shingle_stats)
    return stage_as_parquet(entries.filter("largest_partner >= smallest"))


def _generate_candidate_pairs(entries: DataFrame, centre_predicate: str) -> DataFrame:
    """Pair each selected `centre` with its potential matches in other components."""
    centres = entries.filter(centre_predicate).select(
        "shingle", "node", "root", "size", "largest_partner"
    )
    centres = centres.toDF(
        "shingle", "centre", "centre_root", "centre_size", "centre_partner"
    )
    shingle_counts = entries.select("shingle", "n_rows").distinct()
    pairs = salted_join(entries, centres, "shingle", "node", shingle_counts).filter(
        "root != centre_root AND size <= centre_partner AND centre_size <= largest_partner"
        f" AND (centre < node OR NOT ({centre_predicate}))"
    )
    return stage_as_parquet(pairs.select("centre", "node").distinct())


def _build_prefix_index(
    nodes: DataFrame, similarity: SimilarityParameters
) -> DataFrame:
    """Index each node by the shingles that could be the rarest one it shares with a match.

    The overlap is then limited to that shingle and the node's more frequent ones, which bounds the
    size of the matching set by `largest_partner`. `shared_part` is the fraction of the node's
    shingles that also occur in other components.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            shingles, bounds = build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            shingle_lists = pa.ListArray.from_arrays(bounds, shingles.view(np.int64))
            yield batch.select(["node", "root"]).append_column(
                "shingles", shingle_lists
            )

    shingle_sets = stage_as_parquet(
        nodes.mapInArrow(extract_shingles, "node long, root long, shingles array<long>")
    )
    node_shingles = shingle_sets.selectExpr(
        "node", "root", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = _find_cross_component_keys(node_shingles, "shingle")
    node_window = Window.partitionBy("node")
    frequency_window = node_window.orderBy(F.desc("n_rows"), "shingle")
    percent = similarity.percent
    return (
        salted_join(node_shingles, shared_shingles, "shingle", "node", shared_shingles)
        .withColumn("overlap", F.row_number().over(frequency_window).cast("long"))
        .withColumn("shared_part", F.count("*").over(node_window) / F.col("size"))
        .filter(f"100 * overlap >= {percent} * size")
        .withColumn(
            "largest_partner", F.expr(f"{100 + percent} * overlap DIV {percent} - size")
        )
        .select(_PREFIX_ENTRY_COLUMNS)
    )
