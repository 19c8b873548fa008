"""Vectorized word tokenization and hashing for operators that process text in Arrow batches."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from threadmill.llm.frames import unique_column_name, flatten_struct
from threadmill.operators.shaping import with_column_no_pushdown
from threadmill.session import limit_arrow_batch_size

# Process texts in chunks of roughly this size so that a task's arrays fit in the CPU cache.
CHUNK_BYTES = 512 * 1024

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Lookup tables of word bytes: anything except ASCII whitespace, or only letters and digits. Both
# treat non-ASCII bytes as letters.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit hash of each row of an integer matrix."""
    hashes = np.zeros(len(matrix), np.uint64)
    for column in matrix.T:
        hashes = mix64(hashes + column.astype(np.uint64) + _HASH_MULTIPLIER)
    return hashes.view(np.int64)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with words stored as byte ranges in a shared buffer."""

    data: bytes
    edges: np.ndarray  # interleaved start and end byte offsets of each word
    bounds: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    @classmethod
    def of(
        cls, texts: Sequence[bytes], word_bytes: bytes, lower: bool = True
    ) -> "Words":
        """Tokenize UTF-8 texts into runs of `word_bytes`, optionally lowercasing A-Z."""
        data = b" ".join([b"", *texts, b" " * 8])
        is_word_byte = np.frombuffer(data.translate(word_bytes), np.bool_)
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        bounds = np.searchsorted(
            edges[::2], sizes_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(data.lower() if lower else data, edges, bounds)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        offsets = np.append(self.edges, len(self.data))
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(self.edges), pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_separators.take(np.arange(0, len(self.edges), 2))

    def heads(self, n_bytes: int) -> np.ndarray:
        """Return each word's prefix of up to `n_bytes` (at most 8), packed into an integer."""
        starts, ends = self.edges[::2], self.edges[1::2]
        return self._pieces(starts, np.minimum(ends - starts, n_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        starts, ends = self.edges[::2], self.edges[1::2]
        lengths = ends - starts
        hashes = mix64(self.heads(8))
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        block_indices = concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        offsets = np.repeat(starts[long_words], n_tail_blocks) + 8 * block_indices
        tail = self._pieces(
            offsets, np.minimum(np.repeat(ends[long_words], n_tail_blocks) - offsets, 8)
        )
        tail = mix64(tail + block_indices.astype(np.uint64) * _HASH_MULTIPLIER)
        hashes[long_words] += segment_sums(
            tail, sizes_to_offsets(n_tail_blocks), np.uint64
        )
        return mix64(hashes + lengths.astype(np.uint64) * _HASH_MULTIPLIER)

    def _pieces(self, starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[n_bytes]


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return the hash of the `size`-word window at each word, and the remaining word count.

    The count includes the word itself. Windows are truncated at segment boundaries, so a window
    is complete only where at least `size` words remain.
    """
    n_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    windows = hashes.copy()
    for step in range(1, size):
        windows *= _HASH_MULTIPLIER
        windows[:-step] += np.where(
            n_remaining[:-step] > step, hashes[step:], np.uint64(0)
        )
    return mix64(windows), n_remaining


def as_utf8(text: Column | str = "text") -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).cast("binary")


def _iter_chunk_ranges(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    """Return (start, length) ranges that split `texts` into chunks of roughly `chunk_bytes`."""
    chunk_ids = (
        sizes_to_offsets(np.asarray(pc.binary_length(texts), np.int64) + 1)[:-1]
        // chunk_bytes
    )
    _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
    return zip(starts.tolist(), sizes.tolist())


def map_in_chunks(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `mapInArrow` with batches holding roughly `chunk_bytes` of the `text` column."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch.slice(*span)
                for span in _iter_chunk_ranges(batch["text"], chunk_bytes)
            )

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: transform(split_batches(batches)), schema)


def with_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[[list[bytes]], dict[str, Sequence]],
    schema: str,
) -> DataFrame:
    """Add the columns computed by `metrics_fn` over chunks of texts, one value per text.

    Only the text column is sent to Python. Existing columns with the same names are replaced.
    """
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def compute_text_metrics(texts: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for span in _iter_chunk_ranges(texts, CHUNK_BYTES):
            columns = metrics_fn(texts.slice(*span).to_pylist())
            results.append(
                pa.record_batch(columns, pa.schema(arrow_type)).to_struct_array()
            )
        return pa.concat_arrays(results)

    limit_arrow_batch_size(docs.sparkSession)
    struct_col = unique_column_name(docs, "measures")
    return flatten_struct(
        with_column_no_pushdown(docs, struct_col, compute_text_metrics(as_utf8())),
        struct_col,
    )
