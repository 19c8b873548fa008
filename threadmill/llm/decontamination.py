"""Detect benchmark contamination in a corpus using a positional inverted index.

The index is a table. The corpus is split into segments of a few megabytes, each with its own
sequence of word positions and one posting list per term. Building it needs no shuffle, and the
postings of a frequent term are spread across all segments, so no term becomes a hot key.

A search ranks the terms of each benchmark window by corpus frequency and routes the window only
to segments that contain its rarest term. Within a segment, that term's positions are intersected
with the other terms' posting lists, shifted by their offsets, in order of increasing frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.llm.frames import doc_key
from threadmill.llm.prefilter import join_decisions
from threadmill.llm.tables import read_table
from threadmill.llm.words import (
    ALPHANUMERIC,
    Words,
    as_utf8,
    sizes_to_offsets,
    map_in_chunks,
    offsets_to_segment_ids,
    concat_ranges,
)
from threadmill.operators.joins import lookup_join
from threadmill.operators.shaping import with_column_no_pushdown
from threadmill.scratch import Workspace
from threadmill.session import BATCH_BYTES

WINDOW_WORDS = 10
SEGMENT_BYTES = BATCH_BYTES
# A task holds one segment's postings and about this many windows; larger benchmarks are split up.
WINDOWS_PER_BLOCK = 200_000
# Number of candidate positions (occurrences of rarest terms) that a task checks per batch.
CANDIDATE_BATCH_SIZE = 500_000

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSITION_BITS = 32


def _segment_rows(batch: pa.RecordBatch, segment_id: int) -> Iterator[pa.RecordBatch]:
    words = Words.of(batch["text"].to_pylist(), ALPHANUMERIC)
    terms = words.strings().dictionary_encode()
    term_ids = np.asarray(terms.indices, np.int64)
    counts = np.bincount(term_ids)
    positions = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))).astype(
        np.int32
    )
    schema = pa.schema(
        {
            "segment": pa.int64(),
            "term": pa.string(),
            "places": pa.list_(pa.int32()),
            "doc": batch["doc"].type,
            "first_place": pa.int32(),
            "n": pa.int32(),
        }
    )
    posting_lists = pa.ListArray.from_arrays(sizes_to_offsets(counts), positions)
    for columns in (
        {"term": terms.dictionary, "places": posting_lists, "n": counts},
        {"doc": batch["doc"], "first_place": words.bounds[:-1], "n": words.counts()},
    ):
        n_rows = len(columns["n"])
        nulls = {field.name: pa.nulls(n_rows, field.type) for field in schema}
        yield pa.record_batch(
            {**nulls, **columns, "segment": np.full(n_rows, segment_id)}, schema
        )


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build a positional index from `doc_id` and `text`. Materialize it before searching.

    Words are runs of letters and digits, with A-Z lowercased; null text has no words. Each
    `segment` has one row per `term`, with its `n` ascending positions in `places`, and one row per
    input row, with its `doc` key, start position `first_place` and word count `n`.
    """
    texts = docs.select(doc_key(), as_utf8().alias("text"))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, batch in enumerate(batches, first_segment_id):
            yield from _segment_rows(batch, segment_id)

    doc_type = texts.schema["doc"].dataType.simpleString()
    return map_in_chunks(
        texts,
        index_partition,
        f"segment bigint, term string, places array<int>, doc {doc_type}, first_place int, n int",
        segment_bytes,
    )


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct sliding windows (`item_id`, `terms`). A short item yields one window."""
    lowercased = F.translate(
        F.make_valid_utf8("text"), ascii_uppercase, ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(_WORD), 0)
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    windows = F.transform(
        F.sequence(F.lit(1), last_start),
        lambda start: F.slice("words", start, window_words),
    )
    return (
        with_column_no_pushdown(benchmark.select("item_id", "text"), "words", words)
        .filter(F.size("words") > 0)
        .select("item_id", F.explode(windows).alias("terms"))
        .distinct()
    )


@dataclass(frozen=True)
class _Postings:
    """A segment's postings as sorted, packed (term id, position) keys between two sentinels."""

    keys: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, posting_lists: pa.ListArray) -> "_Postings":
        bounds = sizes_to_offsets(np.asarray(posting_lists.value_lengths()))
        keys = offsets_to_segment_ids(bounds) << _POSITION_BITS | np.asarray(
            posting_lists.flatten()
        )
        return cls(np.concatenate([[-(1 << 62)], keys, [1 << 62]]), bounds + 1)

    def first_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position; past the segment if none."""
        base = term_ids << _POSITION_BITS
        return self.keys[np.searchsorted(self.keys, base + positions)] - base

    def last_before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence before a position; a large negative value if none."""
        base = term_ids << _POSITION_BITS
        return self.keys[np.searchsorted(self.keys, base + positions) - 1] - base


def _intersect_postings(
    postings: _Postings, term_ids: np.ndarray, by_rarity: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Match equal-length windows, returning window indices and first and last positions."""
    anchor = by_rarity[:, 0]
    rarest = term_ids[np.arange(len(term_ids)), anchor]
    sizes = postings.bounds[rarest + 1] - postings.bounds[rarest]
    window = offsets_to_segment_ids(sizes_to_offsets(sizes))
    position = postings.keys[concat_ranges(postings.bounds[rarest], sizes)] % (
        1 << _POSITION_BITS
    )
    for offsets in by_rarity.T[1:]:
        shift = offsets[window] - anchor[window]
        min_pos = position + shift - np.where(shift < 0, slop, 0)
        in_range = (
            postings.first_from(term_ids[window, offsets[window]], min_pos)
            <= min_pos + slop
        )
        window = window[in_range]
        position = position[in_range]

    # All terms are within the slop. Expand from the anchor to find the shortest in-order span.
    length = term_ids.shape[1]
    first, last = position.copy(), position.copy()
    for step in range(1, length):
        before = anchor[window] - step
        after = anchor[window] + step
        left, right = before >= 0, after < length
        first[left] = postings.last_before(
            term_ids[window[left], before[left]], first[left]
        )
        last[right] = postings.first_from(
            term_ids[window[right], after[right]], last[right] + 1
        )
        within_slop = last - first < length + slop
        window = window[within_slop]
        first = first[within_slop]
        last = last[within_slop]
    return window, first, last


def _search_segment(segment: pa.Table, slop: int) -> Iterator[pa.Table]:
    """Yield a segment's matches, given its posting lists, documents and routed windows."""
    term_rows = segment.filter(pc.is_valid(segment["places"]))
    docs = segment.filter(pc.is_valid(segment["doc"])).sort_by("first_place")
    windows = segment.filter(pc.is_valid(segment["terms"]))
    doc_starts = np.asarray(docs["first_place"], np.int64)
    doc_ends = doc_starts + np.asarray(docs["n"])
    postings = _Postings.of(term_rows["places"].combine_chunks())
    lengths = np.asarray(pc.list_value_length(windows["terms"]))
    for length in np.unique(lengths):
        group = windows.filter(lengths == length)
        flat_ids = pc.index_in(
            pc.list_flatten(group["terms"]), term_rows["term"]
        ).fill_null(-1)
        term_ids = np.asarray(flat_ids, np.int64).reshape(-1, length)
        by_rarity = np.asarray(pc.list_flatten(group["by_rarity"]), np.int64).reshape(
            -1, length
        )
        eligible = np.flatnonzero(term_ids.min(axis=1) >= 0)
        cum_sizes = np.cumsum(
            np.diff(postings.bounds)[term_ids[eligible, by_rarity[eligible, 0]]]
        )
        for batch in np.split(
            eligible, np.flatnonzero(np.diff(cum_sizes // CANDIDATE_BATCH_SIZE)) + 1
        ):
            window, first, last = _intersect_postings(
                postings, term_ids[batch], by_rarity[batch], slop
            )
            doc_idx = np.searchsorted(doc_starts, first, side="right") - 1
            matches = {
                "doc": docs["doc"].take(doc_idx),
                "item_id": group["item_id"].take(batch[window]),
                "start": first - doc_starts[doc_idx],
                "end": last + 1 - doc_starts[doc_idx],
                "n_inserted": last + 1 - first - length,
            }
            yield pa.table(matches).filter(last < doc_ends[doc_idx])


def _plan_windows(windows: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Keep windows whose terms are all indexed; add their offsets `by_rarity` and rarest `term`."""
    frequencies = term_counts.groupBy("term").agg(F.sum("n").alias("frequency"))
    window_terms = windows.select("*", F.posexplode("terms").alias("offset", "term"))
    ranked = F.array_sort(F.collect_list(F.struct("frequency", "offset")))
    return (
        lookup_join(window_terms, frequencies, ["term"])
        .groupBy("block", "item_id", "terms")
        .agg(ranked["offset"].alias("by_rarity"))
        .filter(F.size("by_rarity") == F.size("terms"))
        .withColumn("term", F.get("terms", F.get("by_rarity", 0)))
    )


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    windows_per_block: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Search a materialized index for the windows of a benchmark (`item_id`, `text`).

    Each match has a `doc`, an `item_id` and a zero-based word range [`start`, `end`). The range
    contains a window's words in order, with `n_inserted` extra words between them: zero for an
    exact phrase match and up to `slop` for a proximity match. The result may contain duplicates.
    An item without words matches nothing.
    """
    with Workspace(index.sparkSession) as workspace:
        windows, n_windows = workspace.store_and_count(
            benchmark_windows(benchmark, window_words)
        )
        n_blocks = n_windows // windows_per_block + 1
        windows = windows.withColumn("block", F.pmod(F.hash("terms"), F.lit(n_blocks)))
        query_terms = workspace.store(
            windows.select("block", F.explode("terms").alias("term"))
            .groupBy("term")
            .agg(F.collect_set("block").alias("blocks"))
        )
        postings = lookup_join(index, query_terms, ["term"])
        term_counts = workspace.store(postings.select("term", "segment", "n"))
        probes = workspace.store(_plan_windows(windows, term_counts)).join(
            term_counts, "term"
        )
        docs = index.filter(F.col("term").isNull() & (F.col("n") > 0))
        index_rows = postings.unionByName(
            docs.withColumn("blocks", F.lit(list(range(n_blocks))))
        )

        def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for matches in _search_segment(pa.Table.from_batches(batches), slop):
                yield from matches.to_batches()

        doc_type = index.schema["doc"].dataType.simpleString()
        item_type = benchmark.schema["item_id"].dataType.simpleString()
        return workspace.keep(
            index_rows.withColumn("block", F.explode("blocks"))
            .drop("blocks")
            .unionByName(probes, allowMissingColumns=True)
            .groupBy("segment", "block")
            .applyInArrow(
                search_group,
                f"doc {doc_type}, item_id {item_type}, start bigint, end bigint, n_inserted bigint",
            )
        )


def _summarize_matches(matches: DataFrame) -> DataFrame:
    """Count exactly matched words per document and list its exact and proximity-only items."""
    is_exact = F.col("n_inserted") == 0
    preceding = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_to = F.greatest(
        F.max(F.when(is_exact, F.col("end"))).over(preceding), "start"
    )
    exact_items = F.collect_set(F.when(is_exact, F.col("item_id")))
    return (
        matches.distinct()
        .withColumn(
            "n_new", F.when(is_exact, F.greatest(F.col("end") - covered_to, F.lit(0)))
        )
        .groupBy("doc")
        .agg(
            F.sum("n_new").alias("n_hit"),
            F.array_sort(exact_items).alias("item_ids"),
            F.array_sort(F.array_except(F.collect_set("item_id"), exact_items)).alias(
                "near_ids"
            ),
        )
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `near_item_ids` for each input row.

    `n_hit` counts the words covered by exact matches, and `item_ids` lists the matched items.
    `near_item_ids` lists items with only proximity matches. An item with a null id counts toward
    `n_hit` but appears in neither list. Null or empty text has no words, and an empty benchmark
    produces no matches.
    """
    with Workspace(docs.sparkSession) as workspace:
        index = workspace.store(build_index(docs))
        match_summary = _summarize_matches(
            find_matches(index, benchmark, window_words, slop)
        )
        word_counts = index.filter(F.col("term").isNull()).select("doc", "n")
        return workspace.keep(
            lookup_join(word_counts, match_summary, ["doc"], "left").select(
                "doc.doc_id",
                F.col("n").cast("bigint").alias("n_words"),
                F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                F.coalesce("near_ids", F.array()).alias("near_item_ids"),
            )
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows whose text matches any benchmark window, preserving all columns."""
    with Workspace(docs.sparkSession) as workspace:
        matches = find_matches(
            workspace.store(build_index(docs)), benchmark, window_words, slop
        )
        contaminated = workspace.keep(matches.groupBy("doc").count())
    joined, match_col = join_decisions(docs, contaminated, "found")
    return joined.filter(F.col(match_col).isNull()).drop(match_col)


def benchmark_contamination(
    spark: SparkSession, data_dir: str, slop: int = 2
) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it matches."""
    contamination = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        slop=slop,
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("bigint").alias("n_near_items"),
    )
