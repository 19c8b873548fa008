"""Community detection with a bulk-synchronous Louvain method (Blondel et al., 2008).

In each sweep, half of the nodes move to the neighbouring community with the highest modularity
gain; the other half stay fixed to stop neighbours from oscillating. Once the sweeps converge, each
community is collapsed into one node of a smaller graph. Simultaneous moves can still reduce
modularity, so it is measured at every sweep and the best assignment is kept. Active nodes are
chosen by hash and ties are broken by ID, so the result is deterministic.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.joins import lookup_join
from threadmill.scratch import materialize, materialize_with_metric


def _shuffle_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Join to a node or community lookup table with a shuffle hash join.

    These tables change at every sweep, so broadcasting would repeatedly collect them in full.
    """
    return lookup_join(df, lookup_df.hint("shuffle_hash"), [key])


def _relabel(df: DataFrame, column: str, nodes: DataFrame) -> DataFrame:
    """Replace the node IDs in `column` with their community IDs."""
    communities = nodes.selectExpr(f"node AS {column}", "community AS _community")
    labelled = _shuffle_join(df, communities, column)
    return labelled.drop(column).withColumnRenamed("_community", column)


def _run_local_move_sweep(
    edges: DataFrame, nodes: DataFrame, volume: int, sweep: int
) -> tuple[DataFrame, float]:
    """Reassign half of the nodes; return all nodes and the modularity before the sweep."""
    neighbour_weights = _relabel(edges, "dst", nodes).selectExpr(
        "src AS node", "dst AS choice", "IF(is_loop, 0, weight) AS tie", "weight"
    )
    current_communities = nodes.selectExpr(
        "node", "community AS choice", "0 AS tie", "0 AS weight"
    )
    candidates = (
        neighbour_weights.unionByName(current_communities)
        .groupBy("node", "choice")
        .agg(F.sum("tie").alias("tie"), F.sum("weight").alias("weight"))
    )
    community_sizes = nodes.groupBy(F.col("community").alias("choice")).agg(
        F.sum("degree").alias("size"), F.count("*").alias("n_members")
    )
    is_current = F.col("choice") == F.col("community")
    degree = F.col("degree")
    other_members_degree = F.col("size") - F.when(is_current, degree).otherwise(0)
    gain = F.col("tie") - degree * (other_members_degree / volume)
    is_active = F.pmod(F.xxhash64("node", F.lit(sweep // 2)), 2) == sweep % 2
    # Two singletons joining each other would just swap labels, so only the lower ID may move.
    can_move = is_active & F.expr("n_members > 1 OR choice > community")
    modularity_term = F.col("weight") - degree * (F.col("size") / volume)
    updated_nodes = (
        _shuffle_join(
            _shuffle_join(candidates, community_sizes, "choice"), nodes, "node"
        )
        .filter(is_current | can_move)
        .groupBy("node", "degree")
        .agg(
            F.max_by("choice", F.struct(gain, is_current, "choice")).alias("community"),
            F.sum(F.when(is_current, modularity_term)).alias("surplus"),
        )
    )
    updated_nodes, modularity = materialize_with_metric(
        updated_nodes, F.sum("surplus") / volume
    )
    return updated_nodes.drop("surplus"), round(modularity, 9)


def _optimize_modularity(
    edges: DataFrame, nodes: DataFrame, volume: int, tolerance: float
) -> tuple[DataFrame, float]:
    """Run sweep pairs until one gains less than `tolerance`; return the best assignment and gain."""
    history = []
    for sweep in count():
        updated_nodes, modularity = _run_local_move_sweep(edges, nodes, volume, sweep)
        history.append((modularity, nodes))
        if sweep and sweep % 2 == 0 and modularity - history[-3][0] < tolerance:
            best_modularity, best_nodes = max(history, key=lambda entry: entry[0])
            return best_nodes, best_modularity - history[0][0]
        nodes = updated_nodes


def find_communities(
    edges: DataFrame, initial_assignment: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Optimize an initial (`node`, `community`) assignment that covers all nodes in `edges`.

    `edges` (`src`, `dst`, `weight`) must list each edge in both directions, with an integer weight.
    The result never has lower modularity than `initial_assignment`. Stops when merging communities
    improves modularity by less than `tolerance`.
    """
    edges = edges.withColumn("is_loop", F.col("src") == F.col("dst"))
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    nodes, volume = materialize_with_metric(
        _shuffle_join(initial_assignment, degrees, "node"), F.sum("degree")
    )
    if not volume:
        return initial_assignment

    nodes, _ = _optimize_modularity(edges, nodes, volume, tolerance)
    assignment = nodes.select("node", "community")
    gain = tolerance
    while gain >= tolerance:
        edges, nodes = _aggregate_graph(edges, nodes)
        nodes, gain = _optimize_modularity(edges, nodes, volume, tolerance)
        assignment = _relabel(assignment, "community", nodes)
    return assignment


def _aggregate_graph(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse each community into one node, turning its internal edges into a self-loop."""
    community_edges = _relabel(_relabel(edges, "src", nodes), "dst", nodes)
    edges = materialize(
        community_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )
    community_degrees = nodes.groupBy("community").agg(F.sum("degree").alias("degree"))
    return (
        edges.withColumn("is_loop", F.col("src") == F.col("dst")),
        community_degrees.withColumn("node", F.col("community")),
    )
