"""Graph traversal to arbitrary depth. Nodes are unique within their `scope`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.joins import lookup_join
from threadmill.operators.shaping import union_by_name
from threadmill.scratch import materialize, materialize_with_metric

_NODE_KEY = ["scope", "node"]

# Compact the completed BFS levels into one table once this many have accumulated.
_MAX_OPEN_LEVELS = 64


def find_chain_roots(parents: DataFrame) -> DataFrame:
    """Add each node's `root` ancestor and `depth` to rows of (`scope`, `node`, `parent`).

    Both are null if the parent chain leads into a cycle. Uses pointer jumping, so a chain of
    length n takes about log2(n) iterations. If an iteration resolves no new roots, all remaining
    nodes lead into cycles.
    """
    state = materialize(
        parents.selectExpr("*", "parent AS ancestor", "1L AS depth", "false AS arrived")
    )
    while True:
        ancestors = state.selectExpr(
            "scope", "node AS ancestor", "struct(ancestor, depth, arrived) AS ahead"
        )
        next_state = lookup_join(
            state, ancestors, ["scope", "ancestor"], "left"
        ).selectExpr(
            *_NODE_KEY,
            "parent",
            "coalesce(ahead.ancestor, ancestor) AS ancestor",
            "depth + coalesce(ahead.depth, 0) AS depth",
            "coalesce(ahead.arrived, true) AS arrived",
            "arrived AS had_arrived",
        )
        continue_condition = F.expr(
            "bool_or(arrived != had_arrived) AND NOT bool_and(arrived)"
        )
        state, should_continue = materialize_with_metric(next_state, continue_condition)
        if not should_continue:
            return state.selectExpr(
                *_NODE_KEY,
                "parent",
                "IF(arrived, ancestor, NULL) AS root",
                "IF(arrived, depth, NULL) AS depth",
            )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each node's `nearest` source and its distance in `hops`. Ties go to the lowest source.

    Runs a multi-source breadth-first search. `edges` (`scope`, `node`, `neighbour`) must list every
    edge in both directions and is scanned once per level. Isolated and unreachable nodes are
    omitted. An edge can only lead back to the current or previous level, so only those two levels
    are checked for already visited nodes.
    """
    start_nodes = sources.join(
        edges.select(*_NODE_KEY).distinct(), _NODE_KEY, "left_semi"
    )
    frontier = materialize(
        start_nodes.selectExpr(*_NODE_KEY, "0 AS hops", "node AS nearest")
    )
    levels, recently_visited = [frontier], frontier
    while True:
        next_frontier = (
            lookup_join(edges, frontier, _NODE_KEY)
            .groupBy("scope", F.col("neighbour").alias("node"))
            .agg((F.min("hops") + 1).alias("hops"), F.min("nearest").alias("nearest"))
            .join(recently_visited, _NODE_KEY, "left_anti")
        )
        next_frontier, n_new_nodes = materialize_with_metric(
            next_frontier, F.count("*")
        )
        if not n_new_nodes:
            return union_by_name(levels)
        frontier, recently_visited = next_frontier, frontier.unionByName(next_frontier)
        levels.append(next_frontier)
        if len(levels) == _MAX_OPEN_LEVELS:
            levels = [materialize(union_by_name(levels))]
