"""Label documents with the licenses they mention by name or whose text they contain.

The corpus is scanned once in Arrow batches, without a shuffle. Vocabulary lookup is vectorized per
batch, and each automaton runs only on the few texts that contain all of its mandatory words.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.license_templates import LICENSE_TEMPLATES
from threadmill.llm.tables import read_table
from threadmill.llm.templates import Automaton, tokenize
from threadmill.llm.words import ALPHANUMERIC, Words, with_text_metrics

# Maps each license family name to its label.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# A labeled span: (document index, start word offset, end word offset, label).
_Place = tuple[int, int, int, str]


class _Scanner:
    """Matcher for phrases and templates. Each template is indexed by one of its mandatory words."""

    def __init__(self, names: Mapping[str, str], templates: Sequence[tuple[str, str]]):
        self.phrases = [(label, tokenize(phrase)) for phrase, label in names.items()]
        automata = [(label, Automaton.compile(markup)) for label, markup in templates]
        counts = Counter(
            word for _, automaton in automata for word in automaton.mandatory
        )
        self.by_cue = defaultdict(list)
        for label, automaton in automata:
            keyword = max(
                sorted(automaton.mandatory), key=lambda word: (len(word), -counts[word])
            )
            self.by_cue[keyword].append((label, automaton))
        phrase_words = [word for _, phrase in self.phrases for word in phrase]
        self.vocabulary = list(dict.fromkeys([*self.by_cue, *phrase_words]))

    def _mentions(self, token_ids: np.ndarray, bounds: np.ndarray) -> Iterator[_Place]:
        for label, phrase in self.phrases:
            starts = np.flatnonzero(token_ids == self.vocabulary.index(phrase[0]))
            doc_indices = np.searchsorted(bounds, starts, side="right") - 1
            mask = starts + len(phrase) <= bounds[doc_indices + 1]
            for offset, word in enumerate(phrase):
                mask[mask] = token_ids[starts[mask] + offset] == self.vocabulary.index(
                    word
                )
            for doc_idx, start in zip(
                doc_indices[mask], (starts - bounds[doc_indices])[mask].tolist()
            ):
                yield doc_idx, start, start + len(phrase), label

    def _matches(
        self, tokens: pa.Array, token_ids: np.ndarray, bounds: np.ndarray
    ) -> Iterator[_Place]:
        keyword_positions = np.flatnonzero(
            (token_ids >= 0) & (token_ids < len(self.by_cue))
        )
        for doc_idx in np.unique(
            np.searchsorted(bounds, keyword_positions, side="right") - 1
        ):
            words = (
                tokens[bounds[doc_idx] : bounds[doc_idx + 1]].to_numpy(False).tolist()
            )
            unique_words = set(words)
            for keyword in unique_words & self.by_cue.keys():
                for label, automaton in self.by_cue[keyword]:
                    if automaton.mandatory <= unique_words:
                        yield from (
                            (doc_idx, *span, label) for span in automaton.find(words)
                        )

    def __call__(self, texts: list[bytes]) -> dict:
        words = Words.of(texts, ALPHANUMERIC)
        tokens = words.strings()
        vocab_indices = pc.index_in(tokens, pa.array(self.vocabulary, tokens.type))
        token_ids = np.asarray(vocab_indices.fill_null(-1))
        columns = {"n_words": words.counts()}
        for name, spans in (
            ("license_mentions", self._mentions(token_ids, words.bounds)),
            ("license_matches", self._matches(tokens, token_ids, words.bounds)),
        ):
            columns[name] = [[] for _ in texts]
            for doc_idx, start, end, label in sorted(spans):
                columns[name][doc_idx].append(
                    {"label": label, "start": start, "end": end}
                )
        return columns


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    names: Mapping[str, str] = LICENSE_NAMES,
) -> DataFrame:
    """Scan each full `text` and add `n_words`, `license_mentions` and `license_matches`.

    Mentions and matches are arrays of (`label`, `start`, `end`) sorted by position, with zero-based
    word offsets and an exclusive `end`. A mention is an occurrence of a phrase from `names`. A
    match is a span accepted by a (label, markup) template; changing any mandatory word prevents
    the match. Words are runs of letters and digits, with A-Z lowercased.

    Null text has no words. Rows are scanned independently, and existing columns with these names
    are replaced.
    """
    spans_type = "array<struct<label string, start long, end long>>"
    schema = (
        f"n_words long, license_mentions {spans_type}, license_matches {spans_type}"
    )
    return with_text_metrics(docs, _Scanner(names, templates), schema)


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document and score it: 1 for a template match, 0.5 for a mention only, else 0."""
    mentioned = F.col("license_mentions.label")
    matched = F.col("license_matches.label")
    score = (
        F.when(F.size(matched) > 0, 1.0).when(F.size(mentioned) > 0, 0.5).otherwise(0.0)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(mentioned).cast("bigint").alias("n_base"),
        F.array_min("license_mentions.start").alias("first_word"),
        F.array_max("license_mentions.start").alias("last_word"),
        _join_distinct_labels(mentioned).alias("base_labels"),
        _join_distinct_labels(F.concat(mentioned, matched)).alias("labels"),
        score.alias("score"),
    )
