"""Clustering of similar sets from hash collisions, without all-pairs comparison within buckets.

A bucket can hold a third of the corpus, and clustering needs far fewer edges than the bucket has
pairs. Edges are therefore found in two steps, and each one is verified against the full sets.

1. Each set is compared with a few of the sets it collides with. This connects groups of
   near-duplicates with a number of comparisons linear in the group size.
2. Buckets that still span multiple clusters are resolved exactly by prefix filtering (Bayardo et
   al., 2007; Xiao et al., 2008), which compares two of their sets only if they are in different
   clusters and their rarest shingles allow enough overlap.

The clusters thus connect at least the sets that all-pairs comparison within each bucket would.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.operators.components import connected_components
from threadmill.operators.joins import lookup_join
from threadmill.scratch import Workspace

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

_SIZE_FILTER = "size_b <= least(size, reach) AND size <= reach_b"
_MANY_CANDIDATES_THRESHOLD = 64


def find_collisions(workspace: Workspace, entries: DataFrame) -> DataFrame:
    """Return the entries (`node`, `copies`, `bucket`) that share a bucket with another entry.

    A node's `centrality` is the total number of copies across its shared buckets. It is highest for
    the original text from which a group of near-duplicates was derived.
    """
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.sum("copies").alias("weight"), F.count("*").alias("n_nodes"))
        .filter(F.col("n_nodes") > 1)
    )
    centrality = F.sum("weight").over(Window.partitionBy("node")).alias("centrality")
    return workspace.store(
        lookup_join(entries, shared_buckets, ["bucket"]).select(
            "node", "copies", "bucket", centrality
        )
    )


def centre_pairs(collisions: DataFrame) -> DataFrame:
    """Pair each node `a` with its highest-centrality and most frequent bucket centres, as `b`."""
    rank = F.struct("centrality", "copies", "node")
    centres = collisions.groupBy("bucket").agg(F.max(rank).alias("centre"))
    top_centres = F.array(
        F.max("centre")["node"], F.max(F.struct("count", "centre"))["centre"]["node"]
    )
    return (
        lookup_join(collisions, centres, ["bucket"])
        .filter(F.col("node") != F.col("centre.node"))
        .repartition("node")
        .groupBy("node", "centre")
        .count()
        .groupBy(F.col("node").alias("a"))
        .agg(top_centres.alias("b"))
        .withColumn("b", F.explode("b"))
    )


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs (`a`, `b`) whose exact Jaccard similarity meets the `percent` threshold."""
    joined = lookup_join(pairs, sets.selectExpr("node AS a", "shingles AS of_a"), ["a"])
    joined = lookup_join(
        joined, sets.selectExpr("node AS b", "shingles AS of_b"), ["b"]
    )
    overlap = F.size(F.array_intersect("of_a", "of_b")).cast("bigint")
    total_size = F.size("of_a").cast("bigint") + F.size("of_b")
    return joined.filter((100 + percent) * overlap >= percent * total_size).drop(
        "of_a", "of_b"
    )


def _find_roots(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to `root`, its component's lowest node."""
    edges, n_edges = workspace.store_and_count(edges.toDF("a", "b"))
    if not n_edges:
        return edges.toDF("node", "root").limit(0)
    return connected_components(
        edges.withColumn("scope", F.lit(0)), n_links=n_edges
    ).drop("scope")


def _spans_multiple_clusters() -> Column:
    return (F.min("cluster") != F.max("cluster")).alias("in_several")


def _find_cross_cluster_nodes(collisions: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each `node`, with its `cluster`, that shares a bucket with another cluster."""
    clustered = lookup_join(collisions, roots, ["node"], "left").select(
        "bucket", "node", F.coalesce("root", "node").alias("cluster")
    )
    mixed_buckets = (
        clustered.groupBy("bucket").agg(_spans_multiple_clusters()).filter("in_several")
    )
    return (
        lookup_join(clustered, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "cluster")
        .distinct()
    )


def _build_prefixes(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Build each node's prefix: shingles that can be the rarest shared with a cross-cluster match.

    `reach` is the maximum size of such a match. The overlap is limited to this shingle and the
    node's more frequent ones, excluding shingles that occur in only one cluster.
    """
    shingles = nodes.join(sets, "node").select(
        "node",
        "cluster",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), _spans_multiple_clusters()
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("n"), "shingle")
    return (
        lookup_join(shingles, frequencies.filter("in_several"), ["shingle"])
        .withColumn("overlap", F.row_number().over(frequency_window).cast("bigint"))
        .withColumn("reach", F.expr(f"overlap * {100 + percent} DIV {percent} - size"))
        .filter(100 * F.col("reach") >= percent * F.col("size").cast("bigint"))
        .select("shingle", "node", "cluster", "size", "reach")
    )


def _filter_index_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return the prefix rows on which a node `b` can match as the smaller set of a pair."""
    return prefixes.filter("reach >= size").selectExpr(
        "shingle",
        "node AS b",
        "cluster AS cluster_b",
        "size AS size_b",
        "reach AS reach_b",
    )


def _find_candidate_clusters(prefixes: DataFrame, min_candidates: int = 1) -> DataFrame:
    """Join each prefix row to every other cluster that may contain a match on its shingle.

    Joining to one summary row per shingle and cluster avoids enumerating the members of the node's
    own cluster or of clusters that fail the size filter. `b` is the member most likely to match.
    """
    summaries = (
        _filter_index_prefixes(prefixes)
        .groupBy("shingle", "cluster_b")
        .agg(
            F.min("size_b").alias("size_b"),
            F.max("reach_b").alias("reach_b"),
            F.expr("max_by(b, reach_b - size_b) AS b"),
            F.count("*").alias("n_partners"),
        )
        .filter(F.col("n_partners") >= min_candidates)
    )
    return prefixes.join(summaries, "shingle").filter(
        f"cluster != cluster_b AND {_SIZE_FILTER}"
    )


def _merge_matching_clusters(
    workspace: Workspace, candidates: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Verify candidates and map each cluster (`node`) merged into a lower one to its new `root`."""
    pairs, n_pairs = workspace.store_and_count(
        candidates.selectExpr("node AS a", "b", "cluster", "cluster_b").distinct()
    )
    confirmed = _confirm(pairs, sets, percent) if n_pairs else pairs
    return _find_roots(workspace, confirmed.select("cluster", "cluster_b"))


def _relabel_clusters(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace the cluster ids in `column` with the ids of the clusters they were merged into."""
    joined = lookup_join(df, merges.toDF(column, "merged_into"), [column], "left")
    return joined.withColumn(column, F.coalesce("merged_into", column)).select(
        *df.columns
    )


def cluster_sets(
    workspace: Workspace,
    sets: DataFrame,
    collisions: DataFrame,
    pairs: DataFrame,
    percent: int,
) -> DataFrame:
    """Return the `cluster` of every `node` that matches at least one other node.

    `sets` holds the `shingles` of the nodes in `collisions`, and `pairs` the initial candidates
    (`a`, `b`). Two sets match if their Jaccard similarity meets the `percent` threshold.
    """
    if not 0 < percent <= 100:
        raise ValueError("the similarity must be from 1 to 100 percent")
    pairs = pairs.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    roots = _find_roots(workspace, _confirm(pairs, sets, percent))

    unresolved_nodes = workspace.store(_find_cross_cluster_nodes(collisions, roots))
    prefixes = workspace.store(_build_prefixes(unresolved_nodes, sets, percent))

    # Most sets close to a large cluster match its top candidate. Checking that member first
    # avoids comparing them with the rest of the cluster.
    initial_merges = _merge_matching_clusters(
        workspace,
        _find_candidate_clusters(prefixes, _MANY_CANDIDATES_THRESHOLD),
        sets,
        percent,
    )
    prefixes = _relabel_clusters(prefixes, "cluster", initial_merges)
    probes = _find_candidate_clusters(prefixes).select(*prefixes.columns, "cluster_b")
    candidates = probes.join(
        _filter_index_prefixes(prefixes), ["shingle", "cluster_b"]
    ).filter(_SIZE_FILTER)

    for merges in (
        initial_merges,
        _merge_matching_clusters(workspace, candidates, sets, percent),
    ):
        roots = _relabel_clusters(roots, "root", merges).union(merges)
    return roots.selectExpr(
        "explode(array(node, root)) AS node", "root AS cluster"
    ).distinct()
