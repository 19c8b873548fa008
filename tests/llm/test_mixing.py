import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import by_id, sample_table, spaced_words
from threadmill.llm.mixing import (
    apply_mix,
    cyclic_weights,
    mix_thresholds,
    plan_mix,
    source_mix,
)
from threadmill.operators.shaping import create_local_dataframe


def expected_source_targets(sizes: dict, budget: float = 1.0) -> dict:
    """Compute target word counts, redistributing the excess of one capped source at a time."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped, remaining_words = {}, budget * sum(sizes.values())
    while True:
        targets = {
            key: remaining_words * weight / sum(weights.values())
            for key, weight in weights.items()
        }
        over_cap = [source for source in targets if targets[source] > 3 * sizes[source]]
        if not over_cap:
            return {**capped, **targets}
        capped[over_cap[0]] = 3 * sizes[over_cap[0]]
        remaining_words -= capped[over_cap[0]]
        del weights[over_cap[0]]


def assert_targets_are_met(rows: list[dict], budget: float = 1.0) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in expected_source_targets(sizes, budget).items():
        source_rows = by_source[source]
        repeats = {row["repeats"] for row in source_rows}
        sampled_words = sum(row["size"] * row["repeats"] for row in source_rows)
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [*{row["target"] for row in source_rows}] == [pytest.approx(target)]
        assert (
            abs(sampled_words - target)
            <= max(row["size"] for row in source_rows) / 2 + 0.5
        )
        assert max(repeats) <= min(3, min(repeats) + 1)


@pytest.fixture(scope="module")
def uneven(spark):
    """Build a corpus skewed toward one source to force refinement of its boundary bucket."""
    rng = random.Random(1)
    counts = {
        "hot": 20_000,
        "Z": 3,
        "a": 900,
        "\uffff": 40,
        "\U0001f600": 2500,
        "": 1,
        None: 700,
    }
    sources = list(Counter(counts).elements())
    texts = [rng.choice([None, "", "w " * rng.randrange(30)]) for _ in sources]
    return create_local_dataframe(
        spark,
        "doc_id bigint, text string, source string",
        doc_id=list(range(len(sources) + 1)),
        text=[*texts, " "],
        source=[*sources, "wordless"],
    )


def test_source_mix_meets_targets_on_sample_data(spark, data_dir):
    rows = by_id(source_mix(spark, data_dir))
    texts = sample_table(data_dir, "documents", "doc_id", "text")
    assert {key: row["size"] for key, row in rows.items()} == {
        key: len(spaced_words(text)) for key, text in texts.items()
    }
    assert all(row["taken"] == row["size"] * row["repeats"] for row in rows.values())
    assert_targets_are_met(list(rows.values()))


def test_redistributes_capped_source_excess_regardless_of_partitioning(spark, uneven):
    weights = cyclic_weights(uneven)
    plan = by_id(plan_mix(uneven, weights))
    assert_targets_are_met(list(plan.values()))
    mixed = apply_mix(uneven.repartition(5), weights)
    assert mixed.columns == uneven.columns
    repeats = {key: row["repeats"] for key, row in plan.items() if row["repeats"]}
    assert Counter(mixed.toArrow()["doc_id"].to_pylist()) == repeats


def test_mixes_are_nested_as_budget_increases(spark, uneven):
    thresholds = mix_thresholds(uneven, cyclic_weights(uneven), [0, 0.01, 0.3, 1, 5])
    by_source = defaultdict(list)
    for row in thresholds.filter("source_size > 0").orderBy("budget").collect():
        by_source[row.source].append((row.passes, row.threshold))
    for cutoffs in by_source.values():
        assert cutoffs == sorted(cutoffs) and (cutoffs[0][0], cutoffs[-1][0]) == (0, 3)


def test_excludes_sources_without_weights(spark, uneven):
    weights = create_local_dataframe(
        spark, "source string, weight int", source=["a", "Z"], weight=[1, None]
    )
    assert {
        row.source for row in apply_mix(uneven, weights, budget=0.02).collect()
    } == {"a"}
