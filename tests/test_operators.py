import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from threadmill.operators import ranking, shaping
from threadmill.operators.communities import find_communities
from threadmill.operators.components import connected_components
from threadmill.operators.page_rank import page_rank
from threadmill.operators.paths import find_chain_roots, find_nearest_sources
from threadmill.operators.shaping import create_local_dataframe


def test_flatten_records_names_columns_by_path_and_rejects_collisions(spark):
    nested_df = spark.sql(
        "SELECT named_struct('b', named_struct('+1', 1), 'c', array(2)) AS a"
    )
    assert shaping.flatten_records(nested_df, ".").first().asDict() == {
        "a.b.+1": 1,
        "a.c": [2],
    }
    with pytest.raises(ValueError, match="a_c"):
        shaping.flatten_records(nested_df.withColumn("a_c", F.lit(0)))


def test_coerce_types_returns_null_for_invalid_casts(spark):
    df = create_local_dataframe(
        spark, "n string", n=[" 7 ", "3.0", "3.5", "9007199254740993.0", "x"]
    )
    typed_df = shaping.coerce_types(df, "n bigint")
    assert [row.n for row in typed_df.collect()] == [7, 3, None, 9007199254740993, None]


def test_row_digest_distinguishes_null_positions(spark):
    df = create_local_dataframe(
        spark,
        "a string, b string, c array<string>",
        a=["x", None, None, None],
        b=[None, "x", None, None],
        c=[None, None, ["x", None], [None, "x"]],
    )
    assert df.select(shaping.row_digest(df)).distinct().count() == 4


def test_row_indexes_are_contiguous_across_partitions(spark, like_a_cluster):
    df = spark.range(0, 3000, numPartitions=5).selectExpr(
        "greatest(id % 9, 3) AS kind", "id"
    )
    indexed_df = ranking.with_group_index(df, ["kind"], ["id"], "position")
    sorted_rows = collect_sorted_rows(indexed_df, "kind", "id", "row_index", "position")
    assert [row[2] for row in sorted_rows] == list(range(3000))
    assert [row[3] for row in sorted_rows if row[0] == 4] == list(range(333))


@pytest.mark.parametrize("positions", [[0, 4], [4, 1400, 9999]])
def test_nth_rows_handles_small_and_large_offsets(spark, positions):
    df = spark.range(3000).selectExpr("id % 2 AS parity", "id")
    selected_df = ranking.nth_rows(df, ["parity"], ["id"], positions)
    assert collect_sorted_rows(selected_df, "parity", "position", "id") == [
        (parity, n, 2 * n + parity) for parity in (0, 1) for n in positions if n < 1500
    ]


def test_medians_are_exact_when_a_group_spans_partitions(spark, like_a_cluster):
    rng = random.Random(1)
    skewed_values = [rng.choice([7, rng.random() * 99]) for _ in range(2000)]
    groups = {"large": skewed_values, "odd": [1, 5, 2], "even": [1, 2, 4, 9]}
    names, values = zip(
        *((name, float(value)) for name in groups for value in groups[name])
    )
    ids = range(len(values))
    df = create_local_dataframe(
        spark, "name string, v double, id long", name=names, v=values, id=ids
    )
    assert dict(collect_sorted_rows(ranking.exact_median(df, ["name"], "v", "id"))) == {
        name: statistics.median(values) for name, values in groups.items()
    }


@pytest.mark.parametrize("n_links", [None, 161])
def test_connected_components_merge_across_partitions(spark, like_a_cluster, n_links):
    chain = random.Random(1).sample(range(120), 120)
    edges = [("chain", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("hub", 500, leaf) for leaf in range(40)] + [
        ("small", 9, 5),
        ("small", 7, 8),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "scope string, a long, b long"), 8, n_links
    )
    assert collect_sorted_rows(components_df) == [
        *(("chain", node, 0) for node in range(1, 120)),
        *(("hub", node, 0) for node in [*range(1, 40), 500]),
        ("small", 8, 7),
        ("small", 9, 5),
    ]


def test_find_chain_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    parents = [("a", node, node - 1) for node in range(1, 70)]
    parents += [("b", 1, 2), ("b", 2, 3), ("b", 3, 1), ("b", 4, 1)]
    roots_df = find_chain_roots(
        spark.createDataFrame(parents, "scope string, node long, parent long")
    )
    assert collect_sorted_rows(roots_df, "scope", "node", "root", "depth") == [
        *(("a", node, 0, node) for node in range(1, 70)),
        *(("b", node, None, None) for node in range(1, 5)),
    ]


def test_find_nearest_sources_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr("threadmill.operators.paths._MAX_OPEN_LEVELS", 3)
    node_pairs = list(zip("zbcdefx", "bcdefay"))
    edges = [("r", a, b) for a, b in node_pairs] + [("r", b, a) for a, b in node_pairs]
    nearest_df = find_nearest_sources(
        spark.createDataFrame(edges, "scope string, node string, neighbour string"),
        create_local_dataframe(
            spark, "scope string, node string", scope=list("rrrs"), node=list("zaqa")
        ),
    )
    assert collect_sorted_rows(nearest_df, "node", "hops", "nearest") == list(
        zip("abcdefz", [0, 1, 2, 3, 2, 1, 0], "azzaaaz")
    )


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges_df = spark.sql("SELECT 'a' AS src, 'b' AS dst, 3 AS weight")
    scores = dict(collect_sorted_rows(page_rank(edges_df, iterations=1, damping=0.8)))
    assert scores == pytest.approx({"a": 0.1 + 0.8 * 0.25, "b": 0.1 + 0.8 * 0.75})


def test_page_rank_scores_sum_to_one_without_dangling_nodes(spark):
    edges_df = spark.sql(
        "SELECT * FROM VALUES ('a', 'b', 1), ('b', 'a', 1), ('c', 'a', 1)"
    )
    ranks_df = page_rank(
        edges_df.toDF("src", "dst", "weight"), iterations=1, damping=0.7
    )
    assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(
        {"a": 17 / 30, "b": 10 / 30, "c": 3 / 30}
    )


def test_communities_are_independent_of_edge_partitioning(spark, like_a_cluster):
    cliques = [
        (a, b, 5) for group in ("abcd", "wxyz") for a in group for b in group if a != b
    ]
    bridge = [("a", "w", 1), ("w", "a", 1)]
    edges_df = spark.createDataFrame(
        cliques + bridge, "src string, dst string, weight long"
    )
    singletons_df = edges_df.selectExpr("src AS node", "src AS community").distinct()
    baseline, repartitioned = (
        dict(
            collect_sorted_rows(
                find_communities(edges_df.repartition(n), singletons_df),
                "node",
                "community",
            )
        )
        for n in (1, 7)
    )
    assert baseline == repartitioned
    assert not {baseline[node] for node in "abcd"} & {baseline[node] for node in "wxyz"}
    assert len(set(baseline.values())) == 2


def test_communities_keep_merging_on_small_modularity_gains(spark):
    edges = [(node, (node + 1) % 16, 1) for node in range(16)] + [(16, 17, 500)]
    symmetric_edges = edges + [(dst, src, weight) for src, dst, weight in edges]
    edges_df = spark.createDataFrame(symmetric_edges, "src long, dst long, weight long")
    initial_df = edges_df.selectExpr(
        "src AS node", "least(src, 16) AS community"
    ).distinct()
    communities = dict(
        collect_sorted_rows(find_communities(edges_df, initial_df), "node", "community")
    )
    assert len({communities[node] for node in range(16)}) == 1
    assert communities[0] != communities[16] == communities[17]
