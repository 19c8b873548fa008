import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    apply_random_edits,
    ascii_lower,
    brute_force_components,
    random_text,
    sample_table,
    spaced_words,
    windows,
)
from threadmill.llm import similar_sets
from threadmill.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_groups,
)
from threadmill.llm.shingles import ShingleSets
from threadmill.llm.words import NON_SPACE, Words
from threadmill.operators.shaping import create_local_dataframe
from threadmill.scratch import Workspace


def assert_groups_match_brute_force(groups, texts: dict, shingle_words: int) -> None:
    sets = {
        doc_id: set(map(hash, windows(spaced_words(ascii_lower(text)), shingle_words)))
        for doc_id, text in texts.items()
    }
    actual = {
        key: (row["n_shingles"], row["component_id"])
        for key, row in by_id(groups).items()
    }
    assert actual == {
        key: (len(sets[key]), component_id)
        for key, component_id in brute_force_components(sets).items()
    }


def test_groups_match_brute_force(spark, data_dir):
    groups = near_duplicate_groups(spark, data_dir)
    assert_groups_match_brute_force(
        groups, sample_table(data_dir, "documents", "doc_id", "text"), 4
    )
    assert groups.filter("kept != (doc_id = component_id)").isEmpty()


def test_finds_dense_clusters_and_chains_near_similarity_threshold(
    spark, like_a_cluster, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(4)
    original = random_text(rng, 120)
    passage = random_text(rng, 100)
    chain = [random_text(rng, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, original, rng.randrange(1, 5)) for _ in range(200)),
        *(f"{passage} {random_text(rng, rng.randrange(2, 40))}" for _ in range(200)),
        *(random_text(rng, rng.randrange(12), vocabulary=2) for _ in range(100)),
        *chain,
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    groups = find_near_duplicates(documents(spark, texts))
    assert_groups_match_brute_force(groups, dict(enumerate(texts)), 5)


def test_clusters_bucket_exactly_without_candidate_pairs(spark):
    rng = random.Random(5)
    sets = {
        node: set(rng.sample(range(14), rng.randrange(1, 11))) for node in range(150)
    }
    columns = {"node": list(sets), "shingles": list(map(list, sets.values()))}
    sets_df = create_local_dataframe(
        spark, "node long, shingles array<long>", **columns
    )
    empty_pairs = sets_df.selectExpr("node AS a", "node AS b").limit(0)
    with Workspace(spark) as workspace:
        bucket = sets_df.select("node", F.lit(0).alias("bucket"))
        clusters = dict(
            similar_sets.cluster_sets(
                workspace, sets_df, bucket, empty_pairs, 75
            ).collect()
        )
    assert {node: clusters.get(node, node) for node in sets} == brute_force_components(
        sets, 75
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of pairs verified by exact set comparison at each step."""
    counts = []
    original_confirm = similar_sets._confirm

    def confirm_spy(pairs, *args):
        counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(similar_sets, "_confirm", confirm_spy)
    return counts


def test_merges_unlinked_nodes_into_large_cluster_with_few_comparisons(spark, compared):
    sets_df = spark.range(600).selectExpr(
        "id node", "array_append(sequence(-40L, -1), id) shingles"
    )
    candidate_pairs = sets_df.filter("node BETWEEN 1 AND 299").selectExpr(
        "node AS a", "0L AS b"
    )
    with Workspace(spark) as workspace:
        bucket = sets_df.select("node", F.lit(0).alias("bucket"))
        clusters = similar_sets.cluster_sets(
            workspace, sets_df, bucket, candidate_pairs, 80
        ).collect()
    assert dict(clusters) == dict.fromkeys(range(600), 0)
    assert sum(compared) <= 3 * 600


def test_deduplicates_large_group_with_few_comparisons(spark, compared):
    rng = random.Random(6)
    original = random_text(rng, 200)
    texts = [
        original,
        *(apply_random_edits(rng, original, rng.randrange(4)) for _ in range(1500)),
    ]
    assert [
        row.doc_id for row in drop_near_duplicates(documents(spark, texts)).collect()
    ] == [0]
    assert sum(compared) <= 3 * len(texts)


def test_minhash_collision_rate_matches_jaccard_similarity():
    words = [f"word-number-{number}".encode() for number in range(100)]
    tokens = Words.of([b" ".join(words[:90]), b" ".join(words[10:])], NON_SPACE)
    signature_a, signature_b = ShingleSets.of(
        tokens.hashes(), tokens.bounds, 1
    ).min_hashes(5000)
    assert abs(np.mean(signature_a == signature_b) - 0.8) < 0.02
    assert (
        abs(np.mean((signature_a == signature_b).reshape(-1, 5).all(axis=1)) - 0.8**5)
        < 0.04
    )
