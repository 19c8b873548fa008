import dataclasses
import math

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.made_up import to_arrow_table, direction, entry
from threadmill.operators.matrices import normalize_rows
from threadmill.sources.tracker import Tracker
from threadmill.vectors import approximate, maintenance
from threadmill.vectors.duplicates import find_duplicate_entries
from threadmill.vectors.search import get_searchable_entries


@pytest.fixture
def entries(spark):
    return lambda *rows: spark.createDataFrame(
        to_arrow_table("issue_vectors", list(rows))
    )


def test_delete_is_persistent_and_idempotent(spark, tracker, warehouse):
    subjects = ["history", "History", None]
    data_dir = tracker(
        issue_vectors=[entry(n, None, subject=s) for n, s in enumerate(subjects)]
    )
    for n_deleted in (1, 0):
        remaining_df = maintenance.delete_vectors(spark, data_dir, warehouse.root)
        assert collect_sorted_rows(remaining_df, "subject") == [(None,), ("History",)]
        assert warehouse.journal("reports/delete_vectors").last() == {
            "n_deleted": n_deleted
        }


def test_repeated_insert_stores_or_rejects_each_entry_once(spark, tracker, warehouse):
    data_dir = tracker(
        issue_vectors=[entry(1, direction(1.0)), entry(2, None), entry(3, [1.0])]
    )
    for _ in range(2):
        result_df = maintenance.insert_vectors(spark, data_dir, warehouse.root)
    statuses = ["stored", "null_vector", "wrong_dimension"]
    assert collect_sorted_rows(result_df, "entry_id", "status") == list(
        enumerate(statuses, 1)
    )


def test_lifecycle_reports_inserted_rejected_and_deleted_counts(
    spark, tracker, warehouse
):
    rows = [
        entry(1, direction(1.0), subject="history"),
        entry(2, direction()),
        entry(3, [1.0]),
    ]
    maintenance.vector_collection_lifecycle(
        spark, tracker(issue_vectors=rows), warehouse.root
    )
    report = warehouse.journal("reports/vector_collection_lifecycle").last()
    assert report == {"n_inserted": 2, "n_refused": 1, "n_deleted": 1}
    assert collect_sorted_rows(
        warehouse.table("retired_entries").read(), "entry_id"
    ) == [(1,)]


def test_index_probes_subset_of_cells_for_clustered_data(
    spark, large_data_dir, out_dir
):
    approximate.CellIndex.build(
        get_searchable_entries(Tracker(spark, large_data_dir)), out_dir, k=10
    )
    index = approximate.CellIndex.open(spark, out_dir)
    assert index.n_probes < len(index.grid) / 4


def test_duplicate_detection_scales_to_many_identical_vectors(spark):
    duplicates = spark.range(20_000).selectExpr(
        "id AS entry_id",
        "IF(id = 7, 2L, 1L) AS issue_id",
        "'a/b' AS repo",
        "array(1F, 2F) AS vector",
    )
    assert find_duplicate_entries(duplicates, 0.95).count() == 19_999


def test_duplicates_across_blocks_are_paired_once(spark, entries):
    rows = [entry(n, [1.0, n % 2 / 100], issue_id=n % 7) for n in range(30)]
    pairs = find_duplicate_entries(entries(*rows), 0.95, copies_per_block=4)
    assert collect_sorted_rows(pairs, "entry_a", "entry_b") == [
        (a, b) for a in range(30) for b in range(a + 1, 30) if a % 7 != b % 7
    ]


def test_finds_pairs_just_above_threshold_in_large_repo(spark, entries, monkeypatch):
    monkeypatch.setattr("threadmill.operators.simhash._TILE_ROWS", 16)
    originals, noise = np.random.default_rng(1).standard_normal((2, 4000, 64))
    originals = normalize_rows(originals)
    noise = normalize_rows(
        noise - originals * (noise * originals).sum(axis=1, keepdims=True)
    )
    near_duplicates = 0.951 * originals + math.sqrt(1 - 0.951**2) * noise
    rows = [
        entry(n, vector)
        for n, vector in enumerate(np.vstack([originals, near_duplicates]).tolist())
    ]
    pairs = collect_sorted_rows(
        find_duplicate_entries(entries(*rows), 0.95), "entry_a", "entry_b"
    )
    assert {b - a for a, b in pairs} == {4000}
    assert len(pairs) == len(set(pairs)) >= 0.98 * 4000
