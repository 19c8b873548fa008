"""Find duplicate excerpts: windows of `EXCERPT_WORDS` words that occur earlier in the corpus.

An excerpt's seed is its minimizer (lowest shingle hash), so identical excerpts have the same seed
at any position. Adjacent excerpts that share a seed are shuffled as one span, about one per 11
words. A later copy of a span is a duplicate in its entirety. Excerpts are compared individually
only when different spans share a seed, such as at the boundaries of a copied passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.prefilter import fetch_texts
from threadmill.llm.words import (
    NON_SPACE,
    Words,
    hash_rows,
    map_in_chunks,
    segment_sums,
    concat_ranges,
    window_hashes,
)
from threadmill.operators.joins import lookup_join
from threadmill.scratch import Workspace

EXCERPT_WORDS = 28
# The seed length does not affect the result. At this length, seeds rarely match by chance.
_SEED_WORDS = 8


def _hash_excerpts(words: Words) -> tuple[np.ndarray, ...]:
    """Return the start, seed start, seed hash and content hash of every excerpt."""
    shingles, words_remaining = window_hashes(words.hashes(), words.bounds, _SEED_WORDS)
    shingles = shingles.view(np.int64)
    minimizers = shingles >> 32 << 32 | np.arange(len(shingles))
    width = 1
    target_width = EXCERPT_WORDS - _SEED_WORDS + 1
    while width < target_width:
        step = min(width, target_width - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    starts = np.flatnonzero(words_remaining >= EXCERPT_WORDS)
    seed_starts = minimizers[starts] & 0xFFFFFFFF
    shingle_offsets = np.array(
        [*range(0, target_width - 1, _SEED_WORDS), target_width - 1]
    )
    content_hashes = hash_rows(shingles[shingle_offsets[:, None] + starts].T)
    return starts, seed_starts, shingles[seed_starts], content_hashes


def _split_into_spans(texts: DataFrame) -> DataFrame:
    """Return all spans or, if `chosen` lists span starts, each excerpt of those spans."""
    emit_excerpts = "chosen" in texts.columns

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of(batch["text"].to_pylist(), NON_SPACE)
            starts, seed_starts, seeds, content_hashes = _hash_excerpts(words)
            bounds = np.append(
                np.flatnonzero(np.diff(seed_starts, prepend=-1)), len(starts)
            )
            first, last = bounds[:-1], bounds[1:] - 1
            if emit_excerpts:
                offset = np.repeat(words.bounds[:-1], batch["chosen"].value_lengths())
                idx = np.searchsorted(
                    starts[first], offset + np.asarray(batch["chosen"].flatten())
                )
                first = last = concat_ranges(first[idx], np.diff(bounds)[idx])
                content_hashes = content_hashes[first]
            else:
                content_hashes = segment_sums(content_hashes, bounds)
            doc_idx = np.searchsorted(words.bounds, starts[first], side="right") - 1
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(doc_idx),
                    "start": (starts[first] - words.bounds[doc_idx]).astype(np.int32),
                    "end": (
                        starts[last] + EXCERPT_WORDS - words.bounds[doc_idx]
                    ).astype(np.int32),
                    "seed": seeds[first],
                    "content": content_hashes,
                }
            )

    doc_type = texts.schema["doc"].dataType.simpleString()
    return map_in_chunks(
        texts,
        split_batches,
        f"doc {doc_type}, start int, end int, seed long, content long",
    )


def _flag_duplicates(spans: DataFrame) -> DataFrame:
    """Replace `seed` and `content` with `is_later`, true if an identical span occurs earlier."""
    keys = ["seed", "content"]
    position = F.struct("doc", "start")
    earliest = spans.groupBy(*keys).agg(F.min(position).alias("first"))
    flagged = lookup_join(spans, earliest, keys).withColumn(
        "is_later", position != F.col("first")
    )
    return flagged.drop(*keys, "first")


def find_repeated_excerpts(texts: DataFrame) -> DataFrame:
    """Return word spans (`doc`, `start`, `end`) covering exactly the previously seen excerpts.

    `texts` has the columns `doc` and `text` (UTF-8 bytes). The returned spans may overlap.
    """
    with Workspace(texts.sparkSession) as workspace:
        with Workspace(texts.sparkSession) as span_workspace:
            spans = span_workspace.store(_split_into_spans(texts))
            has_variants = F.min("content") != F.max("content")
            seeds = spans.groupBy("seed").agg(
                F.count("*").alias("n"), has_variants.alias("varies")
            )
            shared_seeds = span_workspace.store(seeds.filter("n > 1").drop("n"))
            candidates = span_workspace.store(
                lookup_join(spans, shared_seeds, ["seed"])
            )
            flagged_spans = workspace.store(_flag_duplicates(candidates))
        spans_to_expand = workspace.store(
            flagged_spans.filter("varies AND NOT is_later")
            .groupBy("doc")
            .agg(F.collect_set("start").alias("chosen"))
        )
        excerpts = workspace.store(
            _split_into_spans(fetch_texts(texts, spans_to_expand))
        )
        combined = flagged_spans.drop("varies").unionByName(_flag_duplicates(excerpts))
        return workspace.keep(combined.filter("is_later").drop("is_later"))
