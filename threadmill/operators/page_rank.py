"""Weighted PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.joins import lookup_join
from threadmill.scratch import materialize, materialize_with_metric

# Truncate the lineage after this many iterations. Each batch reuses one shuffle of the edges.
_ITERATIONS_PER_JOB = 5


def _null_safe_key(node: Column) -> Column:
    """Wrap a node in a struct so it can be used as a null-safe join key."""
    return F.struct(node.alias("node"))


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, n_nodes: int, damping: float
) -> DataFrame:
    """Build the transition table: each row adds `share` * source score + `gift` to its `target`.

    Dangling nodes (those without outgoing edges) distribute their score to all nodes. They are
    lumped into one virtual node that holds the sum of their scores (Ipsen and Selee, 2007): every
    contribution to a dangling node also goes to the virtual node, which has an edge to every
    node. This avoids a global aggregation in each iteration.
    """
    virtual_key = _null_safe_key(F.lit(None).cast(nodes.schema["node"].dataType))
    edge_transitions = lookup_join(
        edges, nodes.withColumnRenamed("node", "src"), ["src"]
    ).select(
        _null_safe_key(F.col("src")).alias("source"),
        F.col("dst").alias("node"),
        (damping * F.col("weight") / F.col("out_weight")).alias("share"),
        F.lit(0.0).alias("gift"),
    )
    teleport_transitions = nodes.select(
        virtual_key.alias("source"),
        "node",
        F.lit(damping / n_nodes).alias("share"),
        F.lit((1 - damping) / n_nodes).alias("gift"),
    )
    key = _null_safe_key(F.col("node"))
    targets = F.when(F.isnull("out_weight"), F.array(key, virtual_key)).otherwise(
        F.array(key)
    )
    return lookup_join(
        edge_transitions.unionByName(teleport_transitions), nodes, ["node"]
    ).select("source", F.explode(targets).alias("target"), "share", "gift")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank `score` of each `node` from edges (`src`, `dst`, `weight`).

    Scores are initialized uniformly.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    edges = materialize(edges)
    endpoints = edges.selectExpr("stack(2, src, weight, dst, NULL) AS (node, weight)")
    nodes = endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    nodes, n_nodes = materialize_with_metric(nodes, F.count("*"))
    transitions = materialize(
        _build_transitions(edges, nodes, max(n_nodes, 1), damping)
    )

    def sum_by_target(df: DataFrame, value: Column) -> DataFrame:
        return df.groupBy(F.col("target").alias("source")).agg(
            F.sum(value).alias("score")
        )

    scores = sum_by_target(transitions, F.col("gift") / (1 - damping))
    # The virtual node has no score if the graph has no dangling nodes.
    contribution = F.coalesce("score", F.lit(0.0)) * F.col("share") + F.col("gift")
    for iteration in range(1, iterations + 1):
        scores = sum_by_target(
            lookup_join(transitions, scores, ["source"], "left"), contribution
        )
        if iteration % _ITERATIONS_PER_JOB == 0:
            scores = materialize(scores)
    return scores.select("source.node", "score").dropna(subset=["node"])
