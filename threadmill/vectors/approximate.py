"""Approximate nearest neighbour (ANN) search and related issue lookup using an IVF index."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.vectors import vector_digest
from threadmill.operators import centres
from threadmill.operators.cell_grid import CellGrid
from threadmill.operators.matrices import unit_matrix
from threadmill.operators.ranking import top_n
from threadmill.operators.similarity import SHARD_ROWS, Match, search, search_in_shards
from threadmill.scratch import materialize
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse
from threadmill.vectors.search import get_valid_search_requests, get_searchable_entries

TARGET_RECALL = 0.97

# Number of entries sampled as exact search queries over the full collection to measure recall.
_CALIBRATION_QUERIES = 128


def _as_queries(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        "entry_id AS query_id", "issue_id AS query_issue", "vector"
    )


def _match_other_issues(k: int) -> Match:
    return Match("query_id", ["entry_id"], k, different=("query_issue", "issue_id"))


def _estimate_n_probes(
    indexed: DataFrame, n_entries: int, grid: CellGrid, k: int, recall: float
) -> int:
    """Estimate how many cells a search must probe to reach the target recall.

    Runs an exact search for a sample of entries and measures the probe depth of their true
    neighbours, so the index adapts to how clustered the vectors are.
    """
    sample = centres.draw(
        _as_queries(indexed), "query_id", n_entries, _CALIBRATION_QUERIES
    )
    sample = sample.sort_by("query_id")
    queries = indexed.sparkSession.createDataFrame(sample)
    hits = search(
        queries, indexed.withColumnRenamed("cell", "home"), _match_other_issues(k)
    ).toArrow()
    if not len(hits):
        return 1
    probe_order = grid.closest(unit_matrix(sample["vector"]), len(grid))
    query_indices = np.searchsorted(
        sample["query_id"].to_numpy(), hits["query_id"].to_numpy()
    )
    probe_depths = (
        probe_order.argsort(axis=1)[query_indices, hits["home"].to_numpy()] + 1
    )
    return int(np.quantile(probe_depths, recall, method="higher"))


@dataclass(frozen=True)
class CellIndex:
    """Inverted file (IVF) index grouping entries by nearest centroid (Sivic and Zisserman, 2003).

    A search probes only the `n_probes` cells closest to the query. Entries are sorted by cell, so
    Parquet data skipping avoids reading the other cells.
    """

    grid: CellGrid
    entries: DataFrame
    n_probes: int

    @classmethod
    def build(
        cls, entries: DataFrame, path: str, k: int, recall: float = TARGET_RECALL
    ) -> "CellIndex":
        """Build and write an index of searchable entries, tuned for the target `recall` at `k`."""
        warehouse = Warehouse(entries.sparkSession, path)
        entries = entries.select("entry_id", "issue_id", "vector")
        n_entries = entries.count()
        grid = CellGrid.fit(entries, "entry_id", n_entries)
        indexed = entries.withColumn("cell", grid.nearest_cells(1)[0])
        # Mark the index incomplete: centroids and entries may not match until settings are saved.
        warehouse.journal("settings").add({})
        grid.save(warehouse)
        indexed = indexed.hint("rebalance", "cell").sortWithinPartitions("cell")
        indexed = warehouse.table("entries").replace(indexed)
        n_probes = _estimate_n_probes(indexed, n_entries, grid, k, recall)
        warehouse.journal("settings").add({"n_probes": n_probes})
        return cls(grid, indexed, n_probes)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "CellIndex":
        """Load a completed index written by `build`."""
        warehouse = Warehouse(spark, path)
        settings = warehouse.journal("settings").last()
        if not settings:
            raise FileNotFoundError(f"no finished index at {path}")
        return cls(
            CellGrid.load(warehouse),
            warehouse.table("entries").read(),
            settings["n_probes"],
        )

    def probes(self, queries: DataFrame, at_least: int = 1) -> DataFrame:
        """Add a `cells` column listing the cells to probe for each query."""
        return queries.withColumn(
            "cells", self.grid.nearest_cells(max(self.n_probes, at_least))
        )

    def search(self, requests: DataFrame, k: int) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each request, with exact scores.

        Requests can be further from the centroids than the entries used to tune the index, so
        they probe at least twice the square root of the cell count, with a minimum of eight.
        """
        probes = self.probes(requests, at_least=max(2 * math.isqrt(len(self.grid)), 8))
        return search(probes, self.entries, Match("request_id", ["entry_id"], k))


def _prune_duplicate_vectors(entries: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top `k` from other issues.

    Duplicates score equally and ties are broken by lowest ID. Keeping the first `k` per issue and
    the first `2k` of those leaves `k` candidates whichever issue a query excludes.
    """
    digest = vector_digest("vector").alias("digest")
    digests = materialize(entries.select("entry_id", "issue_id", digest))
    top_per_issue = top_n(digests, ["digest", "issue_id"], ["entry_id"], k)
    retained = top_n(top_per_issue, ["digest"], ["entry_id"], 2 * k)
    redundant_ids = materialize(
        digests.select("entry_id").join(retained, "entry_id", "left_anti")
    )
    return entries.join(redundant_ids, "entry_id", "left_anti")


def find_related_entries(index: CellIndex, k: int) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each indexed entry, excluding its own issue.

    Cells in a region are adjacent, so a query often probes several. They are searched together in
    shard-sized blocks, so each query vector is shuffled only once per block.
    """
    candidates = _prune_duplicate_vectors(index.entries, k)
    cells_per_shard = SHARD_ROWS * len(index.grid) // max(index.entries.count(), 1)
    block_cells = max(min(cells_per_shard, len(index.grid.offsets)), 1)
    queries = index.probes(_as_queries(index.entries))
    hits = search_in_shards(
        queries, candidates, _match_other_issues(k), block_cells=block_cells
    )
    return hits.selectExpr(
        "query_id AS entry_id", "entry_id AS neighbour_id", "rank", "score"
    )


def approx_search_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Build a search index, reload it from storage and run the saved searches against it."""
    tracker = Tracker(spark, data_dir)
    path = Warehouse(spark, out_dir).path("indexes/search")
    CellIndex.build(get_searchable_entries(tracker), path, k)
    hits = CellIndex.open(spark, path).search(get_valid_search_requests(tracker), k)
    return hits.select("request_id", "entry_id", "rank", "score")


def approx_related_issues(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5
) -> DataFrame:
    """For each entry, find the most similar entries from other issues across all repos."""
    path = Warehouse(spark, out_dir).path("indexes/related")
    index = CellIndex.build(get_searchable_entries(Tracker(spark, data_dir)), path, k)
    return find_related_entries(index, k)
