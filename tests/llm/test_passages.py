import random
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    positions_to_spans,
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
from threadmill.llm.excerpts import EXCERPT_WORDS
from threadmill.llm.passages import (
    passage_dedup,
    remove_repeated_passages,
    tune_num_bands,
)

PASSAGE_WORDS = 50


def covered_word_positions(spans: list[dict]) -> set[int]:
    return {
        position for span in spans for position in range(span["start"], span["end"])
    }


def duplicate_paragraph_positions(texts: list) -> list[set[int]]:
    """Return, per text, the word positions of paragraphs clustered with an earlier paragraph."""
    shingle_sets = {}
    for doc_id, text in enumerate(texts):
        start = 0
        for words in map(spaced_words, ascii_lower(text).split("\n")):
            shingle_sets[doc_id, start, start + len(words)] = set(windows(words, 5))
            start += len(words)
    positions = [set() for _ in texts]
    for span, first_span in brute_force_components(shingle_sets).items():
        positions[span[0]].update(range(*span[1:]) if span != first_span else ())
    return positions


def duplicate_excerpt_positions(texts: list) -> list[set[int]]:
    """Return, per text, the word positions in previously seen windows of EXCERPT_WORDS words."""
    seen, positions = set(), [set() for _ in texts]
    for doc_id, text in enumerate(texts):
        for start, window in enumerate(
            windows(spaced_words(ascii_lower(text)), EXCERPT_WORDS)
        ):
            positions[doc_id].update(
                range(start, start + len(window)) if window in seen else ()
            )
            seen.add(window)
    return positions


def test_tune_num_bands_returns_minimum_for_target_recall():
    for percent, recall in [(80, 0.999), (60, 0.99), (95, 0.9999)]:
        miss_probability = 1 - (percent / 100) ** 4
        n_bands = tune_num_bands(percent, recall)
        assert (
            miss_probability**n_bands <= 1 - recall < miss_probability ** (n_bands - 1)
        )
    assert tune_num_bands(100, 0.999) == 1


def test_removes_near_duplicate_paragraphs_and_preserves_unique_text(
    spark, like_a_cluster
):
    rng = random.Random(7)
    base_paragraphs = [
        random_text(rng, rng.choice([3, 12, 45, 60, 110])) for _ in range(25)
    ]

    def make_paragraph() -> str:
        if rng.random() < 0.4:
            return random_text(rng, rng.randrange(70))
        return apply_random_edits(rng, rng.choice(base_paragraphs), rng.randrange(3))

    texts = [
        *("\n".join(make_paragraph() for _ in range(5)) for _ in range(120)),
        *EDGE_CASE_TEXTS,
    ]
    rows = by_id(remove_repeated_passages(documents(spark, texts), recall=0.999999))
    expected = zip(
        duplicate_paragraph_positions(texts), duplicate_excerpt_positions(texts)
    )
    for doc_id, (fuzzy_matches, exact_matches) in enumerate(expected):
        removed, words = covered_word_positions(
            rows[doc_id]["removed_spans"]
        ), spaced_words(texts[doc_id])
        long_spans = [
            span
            for span in positions_to_spans(fuzzy_matches)
            if span["end"] - span["start"] >= EXCERPT_WORDS
        ]
        assert (
            covered_word_positions(long_spans)
            <= removed
            <= fuzzy_matches | exact_matches
        )
        assert rows[doc_id]["n_removed_words"] == len(removed)
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        assert spaced_words(rows[doc_id]["text"]) == remaining_words
        assert removed or rows[doc_id]["text"] == texts[doc_id]


def test_detects_duplicate_passages_within_paragraphs_and_across_line_breaks(spark):
    rng = random.Random(8)
    paragraph = random_text(rng, 40)
    texts = [f"Héllo\n{paragraph}\nbye", f"  Ça va\n\n{paragraph.upper()}\n  end\n"]
    for _ in range(30):
        passage = random_text(rng, PASSAGE_WORDS)
        for variant in (passage, passage.replace(" ", "\n", rng.randrange(30))):
            texts.append(
                f"{random_text(rng, rng.randrange(200))} {variant} {random_text(rng, 90)}"
            )
    rows = by_id(remove_repeated_passages(documents(spark, texts)))
    assert rows[1]["text"] == "  Ça va\n\nend\n"
    assert all(
        rows[doc_id]["text"] == texts[doc_id] for doc_id in range(0, len(texts), 2)
    )
    removed_counts = [
        rows[doc_id]["n_removed_words"] for doc_id in range(1, len(texts), 2)
    ]
    assert EXCERPT_WORDS <= min(removed_counts) and max(removed_counts) <= PASSAGE_WORDS


def test_removes_entire_duplicate_excerpt_within_line(spark):
    rng = random.Random(11)
    source_words = [*random_text(rng, 400).split(), *"a b c".split() * 30]
    texts = []
    for _ in range(60):
        start = rng.randrange(len(source_words) - EXCERPT_WORDS)
        excerpt = " ".join(
            source_words[start : start + rng.choice([27, 28, 29, 35, 49, 70])]
        )
        texts.append(
            f"{random_text(rng, rng.randrange(60))} {excerpt} {random_text(rng, 60)}"
        )
    rows = sorted(by_id(remove_repeated_passages(documents(spark, texts))).items())
    assert [
        covered_word_positions(row["removed_spans"]) for _, row in rows
    ] == duplicate_excerpt_positions(texts)


def test_removes_short_duplicate_when_entire_document_matches(spark, out_dir):
    texts = ["a short\nnote", "a short\nnote", "a short\nreply"]
    documents(spark, texts).write.parquet(f"{out_dir}/documents.parquet")
    rows = sorted(by_id(passage_dedup(spark, out_dir)).items())
    expected = [(False, texts[0]), (True, ""), (False, texts[2])]
    assert [(row["has_repeats"], row["text"]) for _, row in rows] == expected


def test_deduplicates_all_long_passages_in_sample_data(spark, data_dir):
    def find_duplicate_hashes(texts) -> set:
        tokenized_docs = (spaced_words(ascii_lower(text)) for text in texts)
        long_docs = (words for words in tokenized_docs if len(words) >= PASSAGE_WORDS)
        counts = Counter(
            hash(window)
            for words in long_docs
            for window in windows(words, PASSAGE_WORDS)
        )
        return {passage_hash for passage_hash, n in counts.items() if n > 1}

    before = sample_table(data_dir, "documents", "doc_id", "text")
    after = by_id(passage_dedup(spark, data_dir))
    assert after.keys() == before.keys()
    assert all(
        row["has_repeats"] == (row["text"] != before[key]) for key, row in after.items()
    )
    input_duplicates = find_duplicate_hashes(before.values())
    assert input_duplicates and not input_duplicates & find_duplicate_hashes(
        row["text"] for row in after.values()
    )
