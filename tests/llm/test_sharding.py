import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, sample_table
from threadmill.llm.sharding import (
    communication_matrix,
    shard_assignment,
    shuffle_into_shards,
    write_shards,
)


def assert_shards_contiguous_and_balanced(
    assignments: list[tuple[int, int]], n_shards: int
) -> None:
    assert sorted(assignments) == sorted(
        divmod(index, n_shards)[::-1] for index in range(len(assignments))
    )


def test_shard_assignment_fills_each_slot_once_and_preserves_text(spark, data_dir):
    rows = by_id(shard_assignment(spark, data_dir))
    assert_shards_contiguous_and_balanced(
        [(row["shard"], row["slot"]) for row in rows.values()], 16
    )
    assert {key: (row["size"], row["text_crc32"]) for key, row in rows.items()} == {
        key: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for key, text in sample_table(data_dir, "documents", "doc_id", "text").items()
    }


def test_matrix_entries_follow_hypergeometric_distribution():
    n_draws = 4000
    counts = Counter(
        list(communication_matrix([3, 5, 4], [2, 6, 4], seed))[1][1]
        for seed in range(n_draws)
    )
    for value in range(6):
        probability = math.comb(6, value) * math.comb(6, 5 - value) / math.comb(12, 5)
        assert abs(counts[value] - n_draws * probability) < 4 * math.sqrt(
            n_draws * probability
        )


def test_matrix_has_exact_marginals_for_billions_of_rows():
    partition_sizes = [3 * 10**9, 0, 7, 2 * 10**9]
    shard_sizes = [25 * 10**8 + 4, 25 * 10**8 + 3]
    matrix = np.array(list(communication_matrix(partition_sizes, shard_sizes, seed=1)))
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        partition_sizes,
        shard_sizes,
    )


def test_shuffle_is_random_and_independent_of_partitioning(spark, like_a_cluster):
    docs = spark.range(6001).selectExpr("id AS doc_id", "'one text for all' AS text")
    assignments = collect_sorted_rows(
        shuffle_into_shards(docs, 5), "doc_id", "shard", "slot"
    )
    assert assignments == collect_sorted_rows(
        shuffle_into_shards(docs.repartition(3), 5), "doc_id", "shard", "slot"
    )
    assert_shards_contiguous_and_balanced(
        [assignment[1:] for assignment in assignments], 5
    )
    reseeded = collect_sorted_rows(
        shuffle_into_shards(docs, 5, seed=1), "doc_id", "shard", "slot"
    )
    correlations = np.corrcoef(np.hstack([assignments, np.array(reseeded)[:, 1:]]).T)
    assert np.abs(correlations - np.eye(5)).max() < 0.05


def test_duplicate_rows_are_sharded_independently(spark):
    duplicated_docs = spark.range(4000).selectExpr(
        "id DIV 2 AS doc_id", "string(NULL) AS text"
    )
    n_split_pairs = (
        shuffle_into_shards(duplicated_docs, 4)
        .select("doc_id", "shard")
        .distinct()
        .count()
        - 2000
    )
    assert n_split_pairs == pytest.approx(1500, abs=80)


def test_hot_key_does_not_skew_partitions(spark, monkeypatch):
    recorded_sizes = []

    def matrix_spy(partition_sizes, *args):
        recorded_sizes.extend(partition_sizes)
        return communication_matrix(partition_sizes, *args)

    monkeypatch.setattr("threadmill.llm.sharding.communication_matrix", matrix_spy)
    docs = spark.range(3600).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'' AS text"
    )
    assert_shards_contiguous_and_balanced(
        collect_sorted_rows(shuffle_into_shards(docs), "shard", "slot"), 16
    )
    assert max(recorded_sizes) < 2 * np.mean(recorded_sizes)


def test_shards_round_trip_with_fewer_rows_than_shards(spark, out_dir):
    docs = documents(spark, EDGE_CASE_TEXTS)
    write_shards(shuffle_into_shards(docs), out_dir)
    written = spark.read.parquet(out_dir)
    assert collect_sorted_rows(written, "doc_id", "text") == collect_sorted_rows(docs)
    assert_shards_contiguous_and_balanced(
        collect_sorted_rows(written, "shard", "slot"), 16
    )
