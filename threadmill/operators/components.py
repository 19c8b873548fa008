"""Connected components of graphs whose numeric node IDs are local to a scope, such as a repo."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.joins import lookup_join
from threadmill.operators.shaping import union_by_name
from threadmill.scratch import materialize, materialize_with_metric

# Number of edges a task holds in memory when computing local components.
EDGES_PER_CHUNK = 2_000_000


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            n_buffered += len(buffer[-1])
            if n_buffered >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    """Rewrite edges so that each node points directly to the smallest node in its component."""
    scopes = edges["scope"].combine_chunks().dictionary_encode()
    node_ids, endpoints = np.unique(
        np.concatenate([edges["node"], edges["root"]]), return_inverse=True
    )
    endpoint_scopes = np.tile(np.asarray(scopes.indices, np.int64), 2)
    nodes, endpoints = np.unique(
        endpoint_scopes * len(node_ids) + endpoints, return_inverse=True
    )
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        low, high = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, high, low)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    scope_indices, id_indices = np.divmod(nodes, len(node_ids))
    return pa.table(
        {
            "scope": scopes.dictionary.take(scope_indices[non_roots]),
            "node": node_ids[id_indices[non_roots]],
            "root": node_ids[id_indices[roots[non_roots]]],
        }
    )


def _merge_local_components(
    edges: DataFrame, edges_per_chunk: int, n_links: int | None
) -> DataFrame:
    """Contract components within each partition. Spark splits a large scope across partitions."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, edges_per_chunk):
            yield from _contract_to_stars(chunk).to_batches()

    if n_links is None:
        partitioned = edges.hint("rebalance", "scope").sortWithinPartitions("scope")
    else:
        partitioned = edges.coalesce(n_links // edges_per_chunk + 1)
    return partitioned.mapInArrow(contract_partition, edges.schema)


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy("scope", F.col("node").alias(node_alias)).agg(
        F.min("root").alias("lowest")
    )


def _star_step(edges: DataFrame) -> DataFrame:
    """Apply large-star then small-star (Kiveris et al., 2014) to edges pointing to smaller IDs."""
    edges = lookup_join(
        edges, _min_neighbours(edges, "root"), ["scope", "root"], "left"
    )
    edges = edges.select("scope", "node", F.coalesce("lowest", "root").alias("root"))
    edges = lookup_join(edges, _min_neighbours(edges, "node"), ["scope", "node"])
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.select(
        "scope", source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _find_unconverged_scopes(edges: DataFrame) -> DataFrame:
    """Return the scopes in which a node has multiple roots, or has a root and is itself a root."""
    n_roots = F.count_if(F.col("side") == "node")
    return (
        edges.unpivot("scope", ["node", "root"], "side", "number")
        .groupBy("scope", "number")
        .agg(((n_roots > 0) & (F.count("*") > 1)).alias("is_unsettled"))
        .filter("is_unsettled")
        .select("scope")
        .distinct()
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK, n_links: int | None = None
) -> DataFrame:
    """Compute connected components (`scope`, `node`, `root`) from edges (`scope`, `a`, `b`).

    The root is the smallest node in its component and has no row of its own. Most scopes converge
    after partition-local contraction. The rest need star steps, whose number grows with the
    logarithm of the component size rather than with its diameter.

    Shuffling by scope has no benefit when there is only one. In that case, pass materialized edges
    and their count as `n_links`, and each task processes as many as it can hold in memory.
    """
    edges = edges.selectExpr("scope", "a AS node", "b AS root")
    converged_edges = []
    while True:
        edges = materialize(_merge_local_components(edges, edges_per_chunk, n_links))
        pending_scopes, n_pending = materialize_with_metric(
            _find_unconverged_scopes(edges), F.count("*")
        )
        if not n_pending:
            return union_by_name([*converged_edges, edges])
        converged_edges.append(
            lookup_join(edges, pending_scopes, ["scope"], "left_anti")
        )
        edges = _star_step(lookup_join(edges, pending_scopes, ["scope"], "left_semi"))
