"""Near-duplicate document detection with a MinHash LSH forest (Bawa et al., 2005).

Each tree labels a document with a sequence of MinHash values and is stored as a sorted list of
those labels. Similar documents share long prefixes, so they sort next to each other. All trees are
built in one range-partitioned sort, which avoids skew regardless of how many labels are equal.

A region is the set of labels with a common prefix. Its depth is adaptive: the prefix is extended
until the region is small, and the neighbours within it become candidate pairs. Documents that
share a minimum-depth region but are still in different clusters are compared exactly in
`similar_sets`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.frames import doc_key, unique_column_name
from threadmill.llm.prefilter import fetch_texts, split_by_bloom_filter
from threadmill.llm.shingles import ShingleSets
from threadmill.llm.similar_sets import (
    SHINGLE_WORDS,
    SIMILARITY_PERCENT,
    centre_pairs,
    cluster_sets,
    find_collisions,
)
from threadmill.llm.tables import read_table
from threadmill.llm.words import NON_SPACE, Words, hash_rows, with_text_metrics
from threadmill.operators.joins import lookup_join
from threadmill.operators.ranking import top_n
from threadmill.operators.shaping import row_digest
from threadmill.scratch import Workspace, materialize


@dataclass(frozen=True)
class LSHForestParams:
    """Tuning parameters for the LSH forest.

    Two sets with similarity s share no region with probability (1 - s^min_depth)^n_trees. With the
    defaults, this false negative rate is 3e-6 at s = 0.8 and 4e-13 at s = 0.9.
    """

    n_trees: int = 32
    min_depth: int = 5
    max_depth: int = 8
    region_size: int = 4


def _shingle_sets(texts: list[bytes], shingle_words: int) -> ShingleSets:
    words = Words.of(texts, NON_SPACE)
    return ShingleSets.of(words.hashes(), words.bounds, shingle_words)


def _compute_signatures(
    texts: DataFrame, shingle_words: int, params: LSHForestParams
) -> DataFrame:
    """Compute the shingle count, fingerprint and labels (two bytes per level) for each `doc`."""

    def compute_chunk_signatures(chunk: list[bytes]) -> dict:
        sets = _shingle_sets(chunk, shingle_words)
        min_hashes = sets.min_hashes(params.n_trees * params.max_depth)
        labels = [
            row.tobytes() for row in (min_hashes ^ (min_hashes >> 16)).astype(np.uint16)
        ]
        return {"n_shingles": sets.sizes(), **sets.fingerprints(), "labels": labels}

    schema = "n_shingles bigint, high bigint, low bigint, labels binary"
    return with_text_metrics(texts, compute_chunk_signatures, schema).drop("text")


def _adaptive_depths(
    prefix_lengths: list[np.ndarray], params: LSHForestParams
) -> np.ndarray:
    """Return the minimum depth at which each entry's region fits within `region_size`.

    `prefix_lengths[k][i]` is the common prefix length of entry i and the preceding k + 1 entries.
    """
    overflow_depths = np.append(prefix_lengths[-1], np.zeros(params.region_size, int))
    windows = np.lib.stride_tricks.sliding_window_view(
        overflow_depths, params.region_size + 1
    )
    return np.clip(windows.max(axis=1) + 1, params.min_depth, params.max_depth)


def _scan_sorted_batch(
    batch: pa.RecordBatch, params: LSHForestParams
) -> Iterator[pa.RecordBatch]:
    """Scan one batch of sorted labels for candidates.

    Yields one row per entry that may share its minimum-depth region (`bucket`) with another entry,
    and one row per `neighbour` in an entry's adaptive region, with their common prefix `depth`.
    """
    labels = batch["label"].cast(pa.binary(2 * params.max_depth))
    levels = np.frombuffer(
        labels.buffers()[1], np.uint16, len(batch) * params.max_depth
    )
    paths = np.column_stack([batch["tree"], levels.reshape(len(batch), -1)])
    adjacent_lcp = np.append(
        0, np.cumprod(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
    )
    prefix_lengths = [adjacent_lcp]
    for _ in range(params.region_size - 1):
        prefix_lengths.append(np.minimum(adjacent_lcp, np.roll(prefix_lengths[-1], 1)))
    nodes = np.asarray(batch["node"])

    # The first and last regions may continue in another batch, so always emit both end entries.
    may_collide = (
        np.maximum(adjacent_lcp, np.roll(adjacent_lcp, -1)) >= params.min_depth
    )
    may_collide[[0, -1]] = True
    parts = [
        {
            "node": nodes[may_collide],
            "copies": np.asarray(batch["copies"])[may_collide],
            "bucket": hash_rows(paths[may_collide, : params.min_depth + 1]),
        }
    ]
    depths = _adaptive_depths(prefix_lengths, params)
    for lag, lcp in enumerate(prefix_lengths, 1):
        matches = np.flatnonzero(lcp >= depths)
        parts.append(
            {
                "node": nodes[matches],
                "neighbour": nodes[matches - lag],
                "depth": lcp[matches],
            }
        )
    column_names = ("node", "copies", "bucket", "neighbour", "depth")
    for part in parts:
        nulls = pa.nulls(len(part["node"]), pa.int64())
        yield pa.record_batch({name: part.get(name, nulls) for name in column_names})


def _search_forest(distinct_sets: DataFrame, params: LSHForestParams) -> DataFrame:
    """Sort the labels of all trees and scan them for candidates."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _scan_sorted_batch(batch, params)

    label_width = 2 * params.max_depth
    sort_keys = ["tree", "label", "node"]
    return (
        distinct_sets.withColumn("tree", F.explode(F.lit(list(range(params.n_trees)))))
        .withColumn(
            "label", F.substring("labels", F.col("tree") * label_width + 1, label_width)
        )
        .select(*sort_keys, "copies")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            scan_partition,
            "node long, copies long, bucket long, neighbour long, depth long",
        )
    )


def _nearest_neighbours(candidates: DataFrame) -> DataFrame:
    """Pair each node `a` with the neighbour `b` with the greatest total common prefix length."""
    return (
        candidates.filter(F.col("neighbour").isNotNull())
        .selectExpr("stack(2, node, neighbour, neighbour, node) AS (a, b)", "depth")
        .repartition("a")
        .groupBy("a", "b")
        .agg(F.sum("depth").alias("depth"))
        .groupBy("a")
        .agg(F.max(F.struct("depth", "b"))["b"].alias("b"))
    )


def _compute_node_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the `shingles` of each `node`'s text."""

    def compute_shingles(chunk: list[bytes]) -> dict:
        return {"shingles": _shingle_sets(chunk, shingle_words).to_arrow()}

    return with_text_metrics(texts, compute_shingles, "shingles array<bigint>").select(
        "node", "shingles"
    )


def _find_groups(
    docs: DataFrame,
    shingle_words: int,
    similarity_percent: int,
    params: LSHForestParams,
) -> DataFrame:
    """Return `doc`, `n_shingles` and the `first` doc of its duplicate group for each input row."""
    texts = docs.select(doc_key(), "text")
    first_doc = F.min(F.struct(F.isnull("doc.doc_id"), "doc"))["doc"]
    with Workspace(docs.sparkSession) as workspace:
        signatures = workspace.store(_compute_signatures(texts, shingle_words, params))
        distinct_sets = workspace.store(
            signatures.filter("n_shingles > 0")
            .groupBy("high", "low")
            .agg(
                first_doc.alias("doc"),
                F.count("*").alias("copies"),
                F.min("labels").alias("labels"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        candidates = workspace.store(_search_forest(distinct_sets, params))
        collisions = find_collisions(
            workspace, candidates.filter(F.col("bucket").isNotNull())
        )
        candidate_docs = distinct_sets.select("node", "doc").join(
            collisions, "node", "left_semi"
        )
        candidate_texts = fetch_texts(texts, workspace.store(candidate_docs))
        sets = workspace.store(_compute_node_shingles(candidate_texts, shingle_words))
        pairs = _nearest_neighbours(candidates).unionByName(centre_pairs(collisions))
        clusters = cluster_sets(workspace, sets, collisions, pairs, similarity_percent)

        members = workspace.store(
            distinct_sets.join(clusters, "node", "left").select(
                "high", "low", "doc", F.coalesce("cluster", "node").alias("cluster")
            )
        )
        first_by_cluster = members.groupBy("cluster").agg(first_doc.alias("first"))
        first_by_set = lookup_join(members.drop("doc"), first_by_cluster, ["cluster"])
        return workspace.keep(
            lookup_join(signatures, first_by_set, ["high", "low"], "left").select(
                "doc", "n_shingles", F.coalesce("first", "doc").alias("first")
            )
        )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
    params: LSHForestParams = LSHForestParams(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each input row.

    Each text is represented as a set of shingles over whitespace-separated words, with A-Z
    lowercased; a text shorter than `shingle_words` forms a single shingle. Two texts are connected
    if their Jaccard similarity is at least `similarity_percent`. `component_id` is the smallest id
    in the connected component, or null if all its ids are null. Null texts and texts with no words
    match nothing. For a `similarity_percent` well below 80, lower `params.min_depth`.
    """
    groups = _find_groups(docs, shingle_words, similarity_percent, params)
    return groups.selectExpr("doc.doc_id", "n_shingles", "first.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
    params: LSHForestParams = LSHForestParams(),
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated to one row.
    """
    key_col = unique_column_name(docs, "doc")
    rank_col = unique_column_name(docs, "number")
    duplicates = materialize(
        _find_groups(docs, shingle_words, similarity_percent, params)
        .groupBy("doc", F.expr("doc != first AS is_later"))
        .count()
        .filter("is_later OR count > 1")
    )
    candidates, unmatched = split_by_bloom_filter(docs, doc_key(), duplicates)
    deduplicated = top_n(
        candidates.withColumn(key_col, doc_key()),
        [key_col],
        [row_digest(docs)],
        1,
        rank_col,
    )
    keys_to_drop = duplicates.filter("is_later").select(F.col("doc").alias(key_col))
    return (
        deduplicated.join(keys_to_drop, key_col, "left_anti")
        .drop(key_col, rank_col)
        .union(unmatched)
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
