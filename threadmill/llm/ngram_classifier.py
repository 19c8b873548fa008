"""Logistic regression on hashed word and character n-grams, with calibrated probabilities.

Each feature is the relative frequency of a hash bucket among a text's n-grams of one type. A
text's score is therefore a sum of mean weights, which takes one table lookup per n-gram. Relative
frequencies alone cannot capture repetition, so word bigrams already seen in the same text are all
mapped to one bucket.

Only word n-grams are case-sensitive. Words are also hashed lowercased and without punctuation,
both whole and as byte prefixes, so that forms missing from the training data still match by stem.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np

from threadmill.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    Words,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    mix64,
    window_hashes,
)

FEATURE_BITS = 18
WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (2, 4)
STEM_BYTES = (4, 6, 8)

# Added to a text's n-gram count so that very short texts stay near the base rate.
_SMOOTHING = 20
_REPEAT_BUCKET = 0
_EPOCHS = 4
_LEARNING_RATE = 1.0
# A bucket is used only if the z-score of its correlation with the label exceeds this threshold.
_MIN_EVIDENCE = 4.0
# Number of cross-validation folds. Each fold is scored by a model trained on the others.
_N_FOLDS = 4

_Features = tuple[np.ndarray, np.ndarray]


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.intp)


def _ngram_buckets(
    texts: Sequence[bytes], words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bucket indices and the per-text start and end offsets for each n-gram type."""
    hashes = words.hashes()
    offsets = np.repeat(words.bounds, 2)[1:-1]
    for order in WORD_ORDERS:
        ngrams, _ = window_hashes(hashes, words.bounds, order)
        buckets = _hash_to_bucket(ngrams)
        if order > 1:
            salted_hashes = ngrams + offsets_to_segment_ids(words.bounds).astype(
                np.uint64
            )
            sort_indices = np.argsort(salted_hashes, kind="stable")
            buckets[sort_indices[1:][np.diff(salted_hashes[sort_indices]) == 0]] = (
                _REPEAT_BUCKET
            )
        yield buckets, offsets

    terms = Words.of(texts, ALPHANUMERIC)
    offsets = np.repeat(terms.bounds, 2)[1:-1]
    yield _hash_to_bucket(mix64(terms.hashes())), offsets
    for n_bytes in STEM_BYTES:
        yield _hash_to_bucket(
            mix64(mix64(terms.heads(n_bytes)) + np.uint64(n_bytes))
        ), offsets

    decoded = [text.lower().decode() for text in texts]
    padding = max(CHARACTER_ORDERS)
    code_points = np.frombuffer(
        ("\0" * padding).join([*decoded, ""]).encode("utf-32-le"), np.uint32
    )
    offsets = sizes_to_offsets(
        [size for text in decoded for size in (len(text), padding)]
    )[:-1]
    ngrams = np.ones(len(code_points) - padding, np.uint32)
    for order in range(1, padding + 1):
        ngrams = (
            ngrams + code_points[order - 1 : order - 1 + len(ngrams)]
        ) * np.uint32(0x9E3779B1)
        if order in CHARACTER_ORDERS:
            yield (ngrams >> np.uint32(32 - FEATURE_BITS)).astype(np.intp), offsets


def _extract_features(text: bytes) -> _Features:
    """Return a text's sparse feature vector as bucket indices and values."""
    buckets_by_type = [
        buckets
        for buckets, _ in _ngram_buckets([text], Words.of([text], NON_SPACE, False))
    ]
    scales = 1 / (np.array(list(map(len, buckets_by_type))) + _SMOOTHING)
    encoded = [
        indices * len(buckets_by_type) + type_id
        for type_id, indices in enumerate(buckets_by_type)
    ]
    buckets, type_ids = np.divmod(
        np.sort(np.concatenate(encoded, dtype=np.int32)), len(buckets_by_type)
    )
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    return buckets[starts], np.add.reduceat(scales[type_ids], starts).astype(np.float32)


def _extract_packed_features(texts: Sequence[bytes]) -> list[_Features]:
    """Return each text's features as views into two shared buffers.

    Freeing a large buffer returns its memory to the OS; freeing thousands of small arrays does not.
    """
    buckets, values, sizes = bytearray(), bytearray(), []
    for text_buckets, text_values in map(_extract_features, texts):
        buckets += text_buckets.tobytes()
        values += text_values.tobytes()
        sizes.append(len(text_buckets))
    buckets, values = np.frombuffer(buckets, np.int32), np.frombuffer(
        values, np.float32
    )
    return [
        (buckets[start:end], values[start:end])
        for start, end in pairwise(sizes_to_offsets(sizes))
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _compute_moments(examples: Iterable[_Features], labels: np.ndarray) -> np.ndarray:
    """Return per-bucket sums of values, square roots, and square roots over positive examples."""
    value_sums, *sqrt_sums = np.zeros((3, 1 << FEATURE_BITS))
    for (buckets, values), label in zip(examples, labels):
        values = values.astype(float)
        np.add.at(value_sums, buckets, values)
        np.add.at(sqrt_sums[int(label)], buckets, np.sqrt(values))
    return np.array([value_sums, sum(sqrt_sums), sqrt_sums[1]])


def _correlation_z_scores(moments: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the absolute z-score of each bucket's correlation with the label."""
    sum_squares, sums, positive_sums = moments
    variance = np.maximum(sum_squares - sums**2 / len(labels), 1e-9) * labels.var()
    return np.abs(positive_sums - sums * labels.mean()) / np.sqrt(variance)


def _train(
    examples: Sequence[_Features], labels: np.ndarray, moments: np.ndarray
) -> np.ndarray:
    """Fit weights by minimizing logistic loss with AdaGrad. The intercept is left to calibration.

    Buckets far outnumber texts, so rare buckets could memorize the labels. To limit overfitting,
    each bucket's learning rate is proportional to how far its z-score exceeds `_MIN_EVIDENCE`.
    """
    learning_rates = _LEARNING_RATE * np.maximum(
        _correlation_z_scores(moments, labels) - _MIN_EVIDENCE, 0
    )
    is_selected = learning_rates > 0
    weights = np.zeros(1 << FEATURE_BITS)
    grad_sq_sums = np.full(1 << FEATURE_BITS, 1e-4)
    intercept = np.log(labels.mean() / (1 - labels.mean()))
    for _ in range(_EPOCHS):
        for (buckets, values), label in zip(examples, labels):
            selected = np.flatnonzero(is_selected.take(buckets))
            buckets = buckets[selected].astype(np.intp)
            values = values[selected]
            gradient = (
                _sigmoid(intercept + (weights[buckets] * values).sum()) - label
            ) * values
            grad_sq_sums[buckets] += gradient * gradient
            weights[buckets] -= (
                learning_rates[buckets] * gradient / np.sqrt(grad_sq_sums[buckets])
            )
    return weights.astype(np.float32)


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out scores to log odds (Platt, 1999)."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(100):
        fitted = _sigmoid(inputs @ coefficients)
        hessian = inputs.T * (fitted * (1 - fitted)) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (fitted - targets))
        coefficients -= step
        if np.abs(step).max() < 1e-9:
            break
    return coefficients


@dataclass(frozen=True)
class NgramClassifier:
    """A fitted model: 1 MB of weights plus the calibration slope and intercept."""

    weights: np.ndarray
    slope: float
    intercept: float

    @classmethod
    def constant(cls, probability: float) -> "NgramClassifier":
        """Create a model that predicts the same probability for every text."""
        log_odds = float(np.log(probability / (1 - probability)))
        return cls(np.zeros(1 << FEATURE_BITS, np.float32), 0.0, log_odds)


def _cross_fit(examples: Sequence[_Features], labels: np.ndarray) -> NgramClassifier:
    """Average the per-fold models and calibrate the result on out-of-fold scores.

    This uses every label for both training and calibration. Folds are stratified by class.
    """
    folds = np.where(labels, np.cumsum(labels), np.cumsum(1 - labels)) % _N_FOLDS
    fold_masks = [folds == fold for fold in np.unique(folds)]
    moments = [
        _compute_moments(compress(examples, mask), labels[mask]) for mask in fold_masks
    ]
    models, scores = [], np.zeros(len(labels))
    for mask, fold_moments in zip(fold_masks, moments):
        models.append(
            _train(
                list(compress(examples, ~mask)),
                labels[~mask],
                sum(moments) - fold_moments,
            )
        )
        held_out = compress(examples, mask)
        scores[mask] = [
            (models[-1][buckets] * values).sum() for buckets, values in held_out
        ]
    return NgramClassifier(
        np.mean(models, axis=0), *_calibrate(scores, labels).tolist()
    )


def fit_classifiers(
    texts: Sequence[bytes], label_lists: Sequence[Sequence[bool | None]]
) -> Iterator[NgramClassifier]:
    """Fit one classifier per list of labels; None marks a text as unlabelled.

    Falls back to predicting the smoothed base rate if either class has fewer than two examples.
    """
    examples = _extract_packed_features(texts)
    for raw_labels in label_lists:
        is_labelled = [label is not None for label in raw_labels]
        labels = np.array(list(compress(raw_labels, is_labelled)), float)
        if 2 <= labels.sum() <= len(labels) - 2:
            yield _cross_fit(list(compress(examples, is_labelled)), labels)
        else:
            yield NgramClassifier.constant((labels.sum() + 1) / (len(labels) + 2))


def probabilities(
    classifiers: Sequence[NgramClassifier], texts: Sequence[bytes], words: Words
) -> list[np.ndarray]:
    """Return each classifier's probability for each text. `words` must be split on whitespace."""
    weights = np.column_stack([classifier.weights for classifier in classifiers])
    scores = np.zeros((len(texts), len(classifiers)))
    for buckets, offsets in _ngram_buckets(texts, words):
        sums = segment_sums(weights.take(buckets, axis=0), offsets, np.float64)[::2]
        scores += sums / (np.diff(offsets)[::2, None] + _SMOOTHING)
    return [
        _sigmoid(classifier.slope * raw_scores + classifier.intercept)
        for classifier, raw_scores in zip(classifiers, scores.T)
    ]
