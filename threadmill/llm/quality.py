"""Document quality scoring with heuristic rules and classifiers trained on labelled documents.

The classifiers are fitted once on a bounded sample of the labels and serialized with the tasks.
Scoring is then a single pass over the corpus in Arrow batches, without a shuffle.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.ngram_classifier import (
    NgramClassifier,
    fit_classifiers,
    probabilities,
)
from threadmill.llm.sampling import sample_by_hash
from threadmill.llm.tables import read_table
from threadmill.llm.words import (
    NON_SPACE,
    Words,
    as_utf8,
    offsets_to_segment_ids,
    segment_sums,
    window_hashes,
    with_text_metrics,
)
from threadmill.scratch import Workspace

# Limits on the training sample: number of documents and total text size.
MAX_TRAINING_ROWS = 4_000
MAX_TRAINING_BYTES = 16 * 1024 * 1024

REPEAT_WINDOW_WORDS = 5

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Thresholds:
    """Cutoffs for the heuristic rules and the classifier probabilities."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_quality: float = 0.5
    max_toxicity: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Fitted quality and toxicity classifiers."""

    quality: NgramClassifier
    toxicity: NgramClassifier


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Fit both classifiers on the documents with 0/1 `labels` (`doc_id`, `quality`, `toxic`).

    Documents are sampled by a hash of their id and are never truncated. Null labels are ignored,
    and conflicting labels resolve to the lowest quality and highest toxicity. Unless both classes
    are present, a classifier predicts the smoothed positive rate, which is 0.5 with no labels.
    """
    valid_labels = (
        labels.dropna(how="all", subset=["quality", "toxic"])
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("boolean").alias("quality"),
            F.max("toxic").cast("boolean").alias("toxic"),
        )
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    with Workspace(docs.sparkSession) as workspace:
        sampled_labels = sample_by_hash(
            workspace.store(valid_labels), max_rows, "doc_id"
        )
        texts = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        texts = texts.withColumn("text", as_utf8()).filter(
            F.length("text") <= max_bytes
        )
        sample = workspace.store(texts.distinct()).orderBy(F.xxhash64("doc_id", "text"))
        sizes = sample.limit(max_rows).select(F.length("text")).collect()
        n_rows = sum(
            total <= max_bytes for total in accumulate(size for (size,) in sizes)
        )
        train = sample.limit(n_rows).toArrow().to_pydict()
    return QualityModel(
        *fit_classifiers(train["text"], [train["quality"], train["toxic"]])
    )


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    ngram_hashes, n_remaining = window_hashes(
        words.hashes(), words.bounds, REPEAT_WINDOW_WORDS
    )
    starts = np.flatnonzero(n_remaining >= REPEAT_WINDOW_WORDS)
    keys = (ngram_hashes + offsets_to_segment_ids(words.bounds).astype(np.uint64))[
        starts
    ]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(ngram_hashes), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW_WORDS)] = (
        True
    )
    return segment_sums(is_repeated, words.bounds)


def _compute_quality_metrics(
    texts: list[bytes], model: QualityModel, thresholds: Thresholds
) -> dict:
    words = Words.of(texts, NON_SPACE, lower=False)
    n_words = words.counts()
    n_repeated = _count_repeated_words(words)
    failed = (n_words < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * n_words
    )
    quality, toxicity = probabilities([model.quality, model.toxicity], texts, words)
    ignored_bytes = _WHITE_SPACE + _CONTINUATION_BYTES
    return {
        "n_words": n_words,
        "word_chars": [len(text.translate(None, ignored_bytes)) for text in texts],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": list(map(_count_repeated_lines, texts)),
        "n_repeat_words": n_repeated,
        "base_failed": failed,
        "kept": ~failed & (quality >= thresholds.min_quality),
        "quality_probability": quality,
        "toxic_probability": toxicity,
        "is_toxic": toxicity > thresholds.max_toxicity,
    }


def score_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add quality metrics, probabilities and filter flags computed on each full `text`.

    - `n_words`: tokens delimited by ASCII whitespace; `word_chars`: their total code points.
    - `n_symbols`: characters in `#*$%&|<>`; `n_dup_lines`: non-blank lines equal to an earlier one.
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text.
    - `base_failed`: the text has too few words or too many repeated words.
    - `kept`: the text passes the rules and `quality_probability` meets its threshold.
    - `is_toxic`: `toxic_probability` exceeds its threshold. This does not affect `kept`.

    A null text is treated as empty and therefore fails. Rows are scored independently, so duplicate
    rows get the same result. Existing columns with these names are overwritten.
    """
    return with_text_metrics(
        docs,
        lambda texts: _compute_quality_metrics(texts, model, thresholds),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean, quality_probability double,"
        " toxic_probability double, is_toxic boolean",
    )


def drop_rejected(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the non-toxic rows that pass the quality filter, with only their original columns.

    Set `max_toxicity` to 1 to filter by quality alone.
    """
    scored = score_quality(
        docs.select(F.struct("*").alias("row"), "text"), model, thresholds
    )
    return scored.filter("kept AND NOT is_toxic").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the heuristic rules and classifiers fitted on the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).drop("text")
