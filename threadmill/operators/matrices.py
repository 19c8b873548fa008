"""Convert between vector columns and NumPy matrices, and sum matrices across partitions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threadmill.session import limit_arrow_batch_size

# Number of rows gathered and summed at a time, chosen to fit in the CPU cache.
_ROWS_PER_BATCH = 1024


def normalize_rows(matrix: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """L2-normalize each row, writing to `out` if given. All-zero rows are left unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return np.divide(matrix, np.where(norms == 0, 1, norms)[:, None], out=out)


def unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix of unit vectors."""
    matrix = (
        np.asarray(pc.list_flatten(vectors))
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return normalize_rows(matrix, out=matrix)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def scatter_add_rows(
    sums: np.ndarray, targets: np.ndarray, values: np.ndarray, sources: np.ndarray
) -> None:
    """Add row `sources[i]` of `values` to row `targets[i]` of `sums`, for every i.

    Targets with the same number of source rows are summed together in one vectorized block.
    """
    packed_pairs = np.sort(targets.astype(np.int64) << 32 | sources)
    targets = packed_pairs >> 32
    sources = packed_pairs & 0xFFFFFFFF
    starts = np.flatnonzero(np.diff(targets, prepend=-1))
    sizes = np.diff(starts, append=len(targets))
    for size in np.unique(sizes):
        same_size_starts = starts[sizes == size]
        step = max(_ROWS_PER_BATCH // size, 1)
        for offset in range(0, len(same_size_starts), step):
            batch_starts = same_size_starts[offset : offset + step]
            block = values.take(
                sources[np.arange(size)[:, None] + batch_starts], axis=0
            )
            sums[targets[batch_starts]] += block.sum(axis=0)


def sum_over_batches(
    rows: DataFrame,
    shape: tuple[int, int],
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    sent_as: type[np.floating] = np.float64,
) -> np.ndarray:
    """Accumulate every batch of rows into a matrix with `add_batch` and return the total.

    Each task builds a partial matrix. The partials are shuffled by row index and summed, so the
    driver collects one matrix regardless of the task count. Sums are accumulated in double
    precision and serialized as `sent_as`.
    """

    def make_aggregator(accumulate: Callable[[np.ndarray, pa.RecordBatch], None]):
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for batch in batches:
                accumulate(sums, batch)
            nonzero_rows = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch(
                {
                    "row": nonzero_rows,
                    "sums": to_list_array(sums.astype(sent_as)[nonzero_rows]),
                }
            )

        return sum_partition

    def add_partial(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        values = np.asarray(pc.list_flatten(batch["sums"])).reshape(
            len(batch), shape[1]
        )
        scatter_add_rows(sums, batch["row"].to_numpy(), values, np.arange(len(batch)))

    limit_arrow_batch_size(rows.sparkSession)
    schema = f"row bigint, sums array<{'float' if sent_as is np.float32 else 'double'}>"
    partials = rows.mapInArrow(make_aggregator(add_batch), schema).repartition("row")
    total = np.zeros(shape)
    for batch in (
        partials.mapInArrow(make_aggregator(add_partial), schema).toArrow().to_batches()
    ):
        add_partial(total, batch)
    return total
