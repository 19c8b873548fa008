import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    random_text,
    sample_table,
    spaced_words,
)
from threadmill.llm import quality
from threadmill.llm.ngram_classifier import fit_classifiers, probabilities
from threadmill.llm.quality import document_quality, fit_quality_model, score_quality
from threadmill.llm.tables import read_table
from threadmill.llm.words import NON_SPACE, Words
from threadmill.operators.shaping import create_local_dataframe

LABELS = "doc_id bigint, quality int, toxic int"


def assert_rules_hold(row: dict, text: str | None) -> None:
    words = spaced_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(5)
    }
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    assert row["n_words"] == len(words)
    assert row["word_chars"] == sum(map(len, words))
    assert row["n_symbols"] == len(re.findall("[#*$%&|<>]", text or ""))
    assert row["n_dup_lines"] == len(lines) - len(set(lines))
    assert row["n_repeat_words"] == len(repeated_positions)
    assert row["base_failed"] == (
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    )
    assert row["kept"] == (not row["base_failed"] and row["quality_probability"] >= 0.5)


def test_quality_metrics_match_python_reference(spark, data_dir):
    rows = by_id(document_quality(spark, data_dir))
    for doc_id, text in sample_table(data_dir, "documents", "doc_id", "text").items():
        assert_rules_hold(rows[doc_id], text)


def test_filters_by_heuristics_only_without_labels(spark):
    rng = random.Random(3)
    texts = [
        *(random_text(rng, rng.randrange(60), vocabulary=3) for _ in range(80)),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts)
    labels = create_local_dataframe(
        spark, LABELS, doc_id=[0, None], quality=[None, 0], toxic=[None, 1]
    )
    rows = by_id(score_quality(docs, fit_quality_model(docs, labels)))
    for doc_id, text in enumerate(texts):
        assert_rules_hold(rows[doc_id], text)
        assert rows[doc_id]["kept"] != rows[doc_id]["base_failed"]
        assert not rows[doc_id]["is_toxic"]


def test_model_is_accurate_and_calibrated_on_held_out_documents(spark, large_data_dir):
    docs, labels = (
        read_table(spark, large_data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where("doc_id % 2 = 0"))
    held_out = score_quality(
        docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), model
    ).toPandas()
    for label, min_accuracy in (("quality", 0.98), ("toxic", 0.98)):
        y_true = held_out[label]
        y_prob = held_out[f"{label}_probability"]
        assert np.mean((y_prob >= 0.5) == y_true) >= min_accuracy
        bin_errors = (y_prob - y_true).groupby((y_prob * 10).astype(int)).sum()
        assert bin_errors.abs().sum() / len(y_true) < 0.03


def test_classifier_matches_word_stems_case_insensitively():
    rng = random.Random(5)

    def make_text(*keywords: str) -> bytes:
        return " ".join([random_text(rng, 60), *keywords]).encode()

    positives = [
        make_text(*(f"zorblat{rng.randrange(10**6)}" for _ in range(3)))
        for _ in range(40)
    ]
    negatives = [make_text() for _ in range(160)]
    (model,) = fit_classifiers(
        [*positives, *negatives, b""], [[True] * 40 + [False] * 160 + [None]]
    )
    unseen = [make_text("(ZORBLATED)", "ZORBLATING!", "ZORBLATS,"), make_text(), b""]
    (y_prob,) = probabilities([model], unseen, Words.of(unseen, NON_SPACE, lower=False))
    assert (y_prob > 0.5).tolist() == [True, False, False]


@pytest.mark.parametrize("n_true", [0, 1, 2, 3])
def test_probabilities_are_valid_with_few_labels(n_true):
    texts = [b"", b"a", b"a", b"b c", b"d"]
    (model,) = fit_classifiers(texts, [[index < n_true for index in range(len(texts))]])
    (y_prob,) = probabilities([model], texts, Words.of(texts, NON_SPACE, lower=False))
    assert ((0 < y_prob) & (y_prob < 1)).all()


def test_scores_are_independent_of_partitioning(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels, max_rows=100)
    original_scores, repartitioned_scores = (
        by_id(score_quality(df, model).select("doc_id", "quality_probability"))
        for df in (docs, docs.repartition(7, F.hash("text")))
    )
    assert original_scores == repartitioned_scores


@pytest.mark.parametrize(
    ("bounds", "n_texts"), [({"max_rows": 7}, 7), ({"max_bytes": 55}, 5)]
)
def test_training_sample_respects_row_and_byte_limits(
    spark, monkeypatch, bounds, n_texts
):
    docs = documents(spark, [f"{number:010d}" for number in range(30)])
    monkeypatch.setattr(
        quality, "fit_classifiers", lambda texts, labels: (texts, labels)
    )
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    assert len(fit_quality_model(docs, labels, **bounds).quality) == n_texts
