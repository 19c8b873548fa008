"""Remove exact and near-duplicate passages using paragraph-level MinHash banding.

Each paragraph (a line containing words) is represented as a set of shingles. Paragraphs that
collide in a band of their MinHash signatures are verified by exact Jaccard similarity and clustered
into connected components. All but the first paragraph in each component are duplicates.

Copied passages may not align with paragraph boundaries, so any `EXCERPT_WORDS`-word excerpt that
exactly matches an earlier one is also a duplicate, regardless of its position.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.excerpts import EXCERPT_WORDS, find_repeated_excerpts
from threadmill.llm.frames import doc_key, merge_spans, append_or_replace_columns
from threadmill.llm.prefilter import join_decisions, fetch_texts
from threadmill.llm.shingles import ShingleSets
from threadmill.llm.similar_sets import (
    SHINGLE_WORDS,
    SIMILARITY_PERCENT,
    centre_pairs,
    cluster_sets,
    find_collisions,
)
from threadmill.llm.tables import read_table
from threadmill.llm.words import (
    NON_SPACE,
    Words,
    as_utf8,
    sizes_to_offsets,
    hash_rows,
    map_in_chunks,
    concat_ranges,
)
from threadmill.operators.joins import lookup_join
from threadmill.scratch import Workspace

HASHES_PER_BAND = 4
RECALL = 0.999


def tune_num_bands(
    similarity_percent: int, recall: float, hashes_per_band: int = HASHES_PER_BAND
) -> int:
    """Return the minimum number of bands needed to reach `recall` at the given similarity."""
    band_miss_prob = 1 - (similarity_percent / 100) ** hashes_per_band
    return math.ceil(math.log(1 - recall, band_miss_prob)) if band_miss_prob else 1


def _fingerprint_paragraphs(words: Words, hashes: np.ndarray, n_bands: int) -> dict:
    line_breaks = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    bounds = np.union1d(words.bounds, np.searchsorted(words.edges[::2], line_breaks))
    sets = ShingleSets.of(hashes, bounds, SHINGLE_WORDS)
    bands = hash_rows(
        sets.min_hashes(n_bands * HASHES_PER_BAND).reshape(-1, HASHES_PER_BAND)
    )
    return {
        "start": bounds[:-1],
        "end": bounds[1:],
        **sets.fingerprints(),
        "bands": pa.ListArray.from_arrays(np.arange(len(bounds)) * n_bands, bands),
    }


def _split_into_paragraphs(texts: DataFrame, n_bands: int) -> DataFrame:
    """Return one row per paragraph with its location (`place`), fingerprint and `bands`."""

    def extract_paragraphs(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            words = Words.of(chunk["text"].to_pylist(), NON_SPACE)
            paragraphs = _fingerprint_paragraphs(words, words.hashes(), n_bands)
            doc_indices = (
                np.searchsorted(words.bounds, paragraphs["start"], side="right") - 1
            )
            for field in ("start", "end"):
                paragraphs[field] = (
                    paragraphs[field] - words.bounds[doc_indices]
                ).astype(np.int32)
            yield pa.record_batch({"doc": chunk["doc"].take(doc_indices), **paragraphs})

    doc_type = texts.schema["doc"].dataType.simpleString()
    schema = (
        f"doc {doc_type}, start int, end int, high long, low long, bands array<long>"
    )
    return map_in_chunks(texts, extract_paragraphs, schema).select(
        F.struct("doc", "start", "end").alias("place"), "high", "low", "bands"
    )


def _build_shingle_sets(texts: DataFrame, candidate_docs: DataFrame) -> DataFrame:
    """Compute `shingles` for each `node` in the `paragraphs` column of `candidate_docs`."""

    def compute_shingles(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            words = Words.of(chunk["text"].to_pylist(), NON_SPACE)
            node, start, end = map(np.asarray, chunk["paragraphs"].flatten().flatten())
            offset = np.repeat(words.bounds[:-1], chunk["paragraphs"].value_lengths())
            hashes = words.hashes()[concat_ranges(offset + start, end - start)]
            sets = ShingleSets.of(hashes, sizes_to_offsets(end - start), SHINGLE_WORDS)
            yield pa.record_batch({"node": node, "shingles": sets.to_arrow()})

    candidate_texts = fetch_texts(texts, candidate_docs).drop("doc")
    return map_in_chunks(
        candidate_texts, compute_shingles, "node long, shingles array<long>"
    )


def find_repeated_passages(
    docs: DataFrame,
    similarity_percent: int = SIMILARITY_PERCENT,
    recall: float = RECALL,
    min_words: int = EXCERPT_WORDS,
) -> DataFrame:
    """Return the duplicate word `spans` (zero-based, end exclusive) for each `doc` that has any.

    Adjacent or overlapping spans are merged, and each span has at least `min_words` words or covers
    a whole document. `recall` is the probability of detecting a pair of paragraphs whose similarity
    is exactly `similarity_percent`; the probability rises quickly above that threshold.
    """
    texts = docs.select(doc_key(), as_utf8().alias("text"))
    excerpts = find_repeated_excerpts(texts)
    with Workspace(docs.sparkSession) as workspace:
        paragraphs = workspace.store(
            _split_into_paragraphs(texts, tune_num_bands(similarity_percent, recall))
        )
        distinct_sets = workspace.store(
            paragraphs.groupBy("high", "low")
            .agg(
                F.min("place").alias("first"),
                F.count("*").alias("copies"),
                F.first("bands").alias("bands"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        collisions = find_collisions(
            workspace,
            distinct_sets.select("node", "copies", F.explode("bands").alias("bucket")),
        )
        candidate_docs = workspace.store(
            distinct_sets.join(collisions, "node", "left_semi")
            .groupBy("first.doc")
            .agg(
                F.collect_list(F.struct("node", "first.start", "first.end")).alias(
                    "paragraphs"
                )
            )
        )
        sets = workspace.store(_build_shingle_sets(texts, candidate_docs))
        clusters = cluster_sets(
            workspace, sets, collisions, centre_pairs(collisions), similarity_percent
        )

        members = workspace.store(
            distinct_sets.join(clusters, "node", "left")
            .filter("copies > 1 OR cluster IS NOT NULL")
            .select(
                "high", "low", "first", F.coalesce("cluster", "node").alias("cluster")
            )
        )
        first_by_cluster = members.groupBy("cluster").agg(F.min("first").alias("first"))
        first_by_set = lookup_join(members.drop("first"), first_by_cluster, ["cluster"])
        duplicates = lookup_join(paragraphs, first_by_set, ["high", "low"]).filter(
            "place != first"
        )
        merged = merge_spans(duplicates.select("place.*").unionByName(excerpts))
        doc_lengths = paragraphs.groupBy("place.doc").agg(
            F.max("place.end").alias("n_words")
        )
        min_length = F.coalesce("n_words", F.lit(min_words))
        filtered_spans = F.filter(
            "spans", lambda span: span["end"] - span["start"] >= min_length
        )
        return workspace.keep(
            merged.join(doc_lengths.filter(F.col("n_words") < min_words), "doc", "left")
            .select("doc", filtered_spans.alias("spans"))
            .filter(F.size("spans") > 0)
        )


def _remove_spans(text: bytes, spans: list[dict]) -> str:
    """Remove word spans, keeping the whitespace from whichever side has more line breaks."""
    offsets = (Words.of([text], NON_SPACE, lower=False).edges - 1).tolist()
    starts = [*offsets[::2], len(text)]
    ends = [0, *offsets[1::2]]
    segments, position = [], 0
    for start, end in ((span["start"], span["end"]) for span in spans):
        separators = [
            text[ends[word_index] : starts[word_index]] for word_index in (start, end)
        ]
        segments.append(text[position : ends[start]])
        if 0 < start and end < len(starts) - 1:
            segments.append(
                max(separators, key=lambda separator: separator.count(b"\n"))
            )
        position = starts[end]
    return b"".join([*segments, text[position:]]).decode()


def remove_repeated_passages(
    docs: DataFrame,
    similarity_percent: int = SIMILARITY_PERCENT,
    recall: float = RECALL,
    min_words: int = EXCERPT_WORDS,
) -> DataFrame:
    """Remove duplicate passages from `text` and add `removed_spans` and `n_removed_words` columns.

    The first occurrence by `doc_id` (nulls first) and position is kept, including within a single
    document. No rows are dropped, even if their text becomes empty, and null text stays null. Rows
    with the same id and text are treated as one document and have the same words removed. Existing
    columns with the same names are replaced.
    """
    joined, decision_col = join_decisions(
        docs,
        find_repeated_passages(docs, similarity_percent, recall, min_words),
        "found",
    )
    spans = F.col(decision_col)["spans"]

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned_texts = (
            (
                _remove_spans(text.as_py(), doc_spans.as_py())
                if doc_spans.is_valid
                else None
            )
            for text, doc_spans in zip(texts, span_lists)
        )
        return pa.array(cleaned_texts, pa.string())

    text = F.coalesce(
        remove_spans_udf(F.when(spans.isNotNull(), as_utf8()), spans), "text"
    )
    removed_spans = F.coalesce(spans, F.array())
    n_removed = F.aggregate(
        removed_spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    output_columns = {
        "removed_spans": removed_spans,
        "n_removed_words": n_removed.cast("bigint"),
    }
    return append_or_replace_columns(
        joined.withColumn("text", text), output_columns
    ).drop(decision_col)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id",
        "n_removed_words > 0 AS has_repeats",
        "n_removed_words",
        "removed_spans",
        "text",
    )
