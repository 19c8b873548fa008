"""Tests for per-task memory usage when processing vector tables."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.made_up import direction, entry
from threadmill.learning.themes import cluster_issue_vectors
from threadmill.operators import centres
from threadmill.operators.cell_grid import CellGrid
from threadmill.operators.matrices import to_list_array, unit_matrix
from threadmill.vectors.duplicates import find_duplicate_entries

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MB = 2**20


@pytest.fixture
def entries(spark, settings):
    """Return 12 MB of vectors in one partition, using Spark's default Arrow batch size."""
    settings({BATCH_SETTING: "64m"})
    spark.conf.unset(BATCH_SETTING)
    vector_expr = (
        "transform(sequence(1, 768), place -> float(hash(id, place) % 9)) AS vector"
    )
    return spark.range(4000, numPartitions=1).selectExpr("id AS entry_id", vector_expr)


def max_batch_bytes(df) -> int:
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    return max(
        size for (size,) in df.mapInArrow(get_batch_sizes, "size long").collect()
    )


def peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def random_vectors(n: int) -> pa.Array:
    return to_list_array(np.random.default_rng(n).standard_normal((n, 768), np.float32))


def test_vectors_are_normalized_without_extra_copy():
    vectors = random_vectors(1024)
    assert peak_bytes(lambda: unit_matrix(vectors)) < 7 * MB


def test_grid_fit_uses_small_batches_and_one_python_worker_per_task(
    entries, monkeypatch, capsys
):
    sum_over_batches = centres.sum_over_batches

    def explain_and_sum(df, *args):
        df.explain()
        return sum_over_batches(df, *args)

    monkeypatch.setattr(centres, "sum_over_batches", explain_and_sum)
    assert len(CellGrid.fit(entries, "entry_id", 4000)) == 16 * 4
    plans = capsys.readouterr().out
    assert "Range" in plans and "Python" not in plans
    assert max_batch_bytes(entries) < 5 * MB


def test_cluster_assignment_and_distance_use_one_python_worker_per_task(
    spark, tracker, capsys
):
    data_dir = tracker(
        issue_vectors=[entry(0, direction(2.0)), entry(1, direction(0, 3.0))]
    )
    assignments = cluster_issue_vectors(spark, data_dir, k=1)
    assignments.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [row.distance for row in assignments.collect()] == pytest.approx(
        [0.5**0.5] * 2
    )


def test_duplicate_detection_hashes_and_verifies_in_small_batches(entries):
    issues = entries.selectExpr("*", "entry_id AS issue_id", "'owner/name' AS repo")
    assert find_duplicate_entries(issues, 0.95).isEmpty()
    assert max_batch_bytes(entries) < 5 * MB
