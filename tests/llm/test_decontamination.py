import hashlib
import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    plain_words,
    random_text,
    sample_table,
    windows,
)
from threadmill.llm.decontamination import (
    benchmark_contamination,
    build_index,
    drop_contaminated,
    find_matches,
    measure_contamination,
)
from threadmill.scratch import materialize


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def exact_matches(texts: dict, items: dict, ngram_size: int) -> set[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items.items():
        for ngram in windows(plain_words(text), ngram_size):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    return {
        (doc_id, item_id, start, start + length)
        for doc_id, words in (
            (doc_id, plain_words(text)) for doc_id, text in texts.items()
        )
        for length in lengths
        for start in range(len(words) - length + 1)
        for item_id in item_ids_by_ngram.get(tuple(words[start : start + length]), ())
    }


def contains_subsequence(span: list[str], ngram: tuple[str, ...]) -> bool:
    remaining = iter(span)
    return all(word in remaining for word in ngram)


def test_contamination_report_matches_brute_force(spark, data_dir):
    texts = sample_table(data_dir, "documents", "doc_id", "text")
    matches = exact_matches(
        texts, sample_table(data_dir, "benchmark", "item_id", "text"), 10
    )
    report = by_id(benchmark_contamination(spark, data_dir))
    assert matches and report.keys() == texts.keys()
    for doc_id, row in report.items():
        doc_matches = [match[1:] for match in matches if match[0] == doc_id]
        item_ids = sorted({str(item_id) for item_id, _, _ in doc_matches})
        assert row["n_words"] == len(plain_words(texts[doc_id]))
        assert row["n_hit"] == len(
            {pos for _, start, end in doc_matches for pos in range(start, end)}
        )
        assert (row["n_items"], row["contaminated"]) == (
            len(item_ids),
            bool(doc_matches),
        )
        assert (
            row["items_sha256"]
            == hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_with_many_segments_and_blocks(
    spark, like_a_cluster, slop
):
    rng = random.Random(slop)
    texts = [
        *(random_text(rng, rng.randrange(40), vocabulary=5) for _ in range(60)),
        *EDGE_CASE_TEXTS,
    ]
    items = [
        *(random_text(rng, rng.randrange(9), vocabulary=6) for _ in range(25)),
        *EDGE_CASE_TEXTS,
    ]
    index = materialize(build_index(documents(spark, texts), segment_bytes=200))
    matches = find_matches(
        index, benchmark(spark, items), 5, slop, windows_per_block=15
    ).collect()

    exact = {
        (row.doc.doc_id, row.item_id, row.start, row.end)
        for row in matches
        if not row[-1]
    }
    assert exact == exact_matches(dict(enumerate(texts)), dict(enumerate(items)), 5)
    assert {(row.doc.doc_id, row.item_id) for row in matches} == {
        (doc_id, item_id)
        for doc_id, words in enumerate(map(plain_words, texts))
        for item_id, item in enumerate(items)
        for ngram in set(windows(plain_words(item), 5))
        for start in range(len(words))
        if contains_subsequence(words[start : start + len(ngram) + slop], ngram)
    }


def test_document_tokens_can_be_reconstructed_from_index(spark):
    texts = ["To be, or NOT to be", *EDGE_CASE_TEXTS]
    rows = build_index(documents(spark, texts).coalesce(1), segment_bytes=40).collect()
    term_by_position = {
        (row.segment, pos): row.term for row in rows for pos in row.places or ()
    }
    assert {
        row.doc.doc_id: [
            term_by_position[row.segment, row.first_place + i] for i in range(row.n)
        ]
        for row in rows
        if row.doc
    } == dict(enumerate(map(plain_words, texts)))


def test_phrase_matches_do_not_cross_document_boundaries(spark):
    docs = documents(
        spark, ["x red green", "blue x", "Red, green; BLUE!", None], [1, 2, 2, None]
    )
    items = benchmark(
        spark, ["red green blue", "red green blue", "green blue"], [7, 7, None]
    )
    contaminated_rows = (
        measure_contamination(docs.coalesce(1), items).filter("n_hit > 0").collect()
    )
    assert [tuple(row) for row in contaminated_rows] == [(2, 3, 3, [7], [])]
    assert {row.text for row in drop_contaminated(docs, items).collect()} == {
        "x red green",
        "blue x",
        None,
    }


def test_empty_benchmark_produces_no_matches(spark):
    contamination_df = measure_contamination(
        documents(spark, ["a b"]), benchmark(spark, [])
    )
    assert [tuple(row) for row in contamination_df.collect()] == [(0, 2, 0, [], [])]
