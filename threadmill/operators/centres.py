"""Distributed k-means over the L2-normalized values of a `vector` column.

Tasks assign rows to clusters with a matrix product and Spark aggregates their partial sums, so
only the centroids are collected to the driver. Unlike MLlib's estimator, this implementation
accepts initial centroids, which is required to merge many small clusters into a few good ones.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.matrices import (
    to_list_array,
    sum_over_batches,
    unit_matrix,
    normalize_rows,
)
from threadmill.operators.shaping import create_local_dataframe
from threadmill.sources.table import Table

_SMALL_CLUSTERS_PER_CENTRE = 8

# Maximum number of row-to-centroid distances computed at a time.
_PAIRS_PER_BATCH = 2**23

# Converts a vector column to the matrix of unit vectors to cluster.
DirectionsFn = Callable[[pa.Array], np.ndarray]


def argmin_n(
    points: np.ndarray,
    n_columns: int,
    distance_fn: Callable[[np.ndarray], np.ndarray],
    n: int,
) -> np.ndarray:
    """Return column indices of each point's `n` smallest `distance_fn` values, smallest first."""

    def argmin_chunk(chunk: np.ndarray) -> np.ndarray:
        distances = distance_fn(chunk)
        return distances.argmin(1)[:, None] if n == 1 else distances.argsort(1)[:, :n]

    chunks = np.array_split(points, len(points) * n_columns // _PAIRS_PER_BATCH + 1)
    return np.concatenate([argmin_chunk(chunk).astype(np.int32) for chunk in chunks])


def closest_centres(points: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the `n` centroids nearest to each point, nearest first."""
    half_squared_norms = np.einsum("ij,ij->i", centres, centres) / 2
    return argmin_n(
        points, len(centres), lambda chunk: half_squared_norms - chunk @ centres.T, n
    )


def nearest_cells(centres: np.ndarray, n: int) -> Column:
    """Return a column with the indices of the `n` centroids nearest to each normalized vector."""

    @F.arrow_udf("array<int>")
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        return to_list_array(closest_centres(unit_matrix(vectors), centres, n))

    return find_nearest_cells.asNondeterministic()("vector")


def nearest_cell_and_distance(centres: np.ndarray, means: np.ndarray) -> Column:
    """Return a struct of each normalized vector's nearest `cell` and `distance` to that cell's mean.

    Computing these as two dependent columns would need two Python workers per task.
    """

    @F.arrow_udf("cell int, distance double")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        points = unit_matrix(vectors)
        cells = closest_centres(points, centres, 1).ravel()
        points -= means[cells]
        distances = np.linalg.norm(points, axis=1)
        return pa.StructArray.from_arrays([cells, distances], ["cell", "distance"])

    return assign_cells.asNondeterministic()("vector")


def draw(df: DataFrame, key: str, n_rows: int, n: int) -> pa.Table:
    """Randomly sample `n` of the `n_rows` rows, downsampling first to keep the final task small."""
    sampled = df.sample(min((2 * n + 50) / max(n_rows, 1), 1.0), seed=n)
    return sampled.orderBy(F.xxhash64(key, F.lit(n))).limit(n).toArrow()


def cell_means(
    df: DataFrame, centres: np.ndarray, directions: DirectionsFn = unit_matrix
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and count of the normalized vectors assigned to each centroid."""

    def add_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        points = directions(batch["vector"])
        cells = closest_centres(points, centres, 1).ravel()
        for cell in np.unique(cells):
            members = points[cells == cell]
            sums[cell] += np.append(members.sum(axis=0), len(members))

    # The last column holds the row count.
    sums = sum_over_batches(
        df.select("vector"), (len(centres), centres.shape[1] + 1), add_batch
    )
    sizes = sums[:, -1]
    return sums[:, :-1] / np.maximum(sizes, 1)[:, None], sizes.astype(np.int64)


def run_kmeans(
    df: DataFrame,
    centres: np.ndarray,
    tolerance: float,
    spherical: bool = False,
    directions: DirectionsFn = unit_matrix,
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means over all rows and return the means and sizes of the non-empty cells.

    Stops when an iteration reduces the mean squared distance (at most 1) by less than
    `tolerance`. Spherical k-means assigns rows by cosine similarity instead of Euclidean distance.
    """
    explained = -np.inf
    while True:
        means, sizes = cell_means(
            df, normalize_rows(centres) if spherical else centres, directions
        )
        centres = means[sizes > 0]
        sizes = sizes[sizes > 0]
        prev_explained = explained
        explained = sizes @ (centres**2).sum(axis=1) / max(sizes.sum(), 1)
        if explained - prev_explained < tolerance:
            return centres, sizes


def fit_coarse_cells(
    df: DataFrame,
    key: str,
    n_rows: int,
    n_cells: int,
    tolerance: float = 0.01,
    directions: DirectionsFn = unit_matrix,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit up to `n_cells` cells, seeded from sampled rows, and return their means and sizes."""
    seeds = draw(df.select(key, "vector"), key, n_rows, n_cells)["vector"]
    initial_centres = (
        np.unique(directions(seeds), axis=0) if len(seeds) else np.empty((0, 0))
    )
    return run_kmeans(
        df, initial_centres, tolerance, spherical=True, directions=directions
    )


def merge_closest_clusters(means: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Merge clusters down to `k` using minimum-variance linkage (Ward, 1963)."""
    means = means.copy()
    sizes = sizes.astype(np.float64)
    while len(means) > k:
        gram = means @ means.T
        squared_distances = np.add.outer(gram.diagonal(), gram.diagonal()) - 2 * gram
        costs = squared_distances * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
        np.fill_diagonal(costs, np.inf)
        target, source = np.unravel_index(costs.argmin(), costs.shape)
        means[target] = np.average(
            means[[target, source]], axis=0, weights=sizes[[target, source]]
        )
        sizes[target] += sizes[source]
        means = np.delete(means, source, axis=0)
        sizes = np.delete(sizes, source)
    return means


def fit_centres(
    df: DataFrame, key: str, k: int, tolerance: float = 0.001
) -> np.ndarray:
    """Fit up to `k` centroids to the normalized vectors.

    Plain k-means often splits one natural cluster and merges two others. To avoid this, fit many
    small clusters first, merge them down to `k`, then refine the result with k-means.
    """
    means, sizes = fit_coarse_cells(df, key, df.count(), _SMALL_CLUSTERS_PER_CENTRE * k)
    return run_kmeans(df, merge_closest_clusters(means, sizes, k), tolerance)[0]


def save_centres(table: Table, centres: np.ndarray) -> None:
    """Overwrite the table with one (`cell`, `centre`) row per centroid."""
    columns = {"cell": np.arange(len(centres)), "centre": to_list_array(centres)}
    table.replace(
        create_local_dataframe(table.spark, "cell int, centre array<double>", **columns)
    )


def load_centres(table: Table) -> np.ndarray:
    """Load the centroids written by `save_centres`."""
    stored = table.read().toArrow().sort_by("cell")
    return np.stack(stored["centre"].to_numpy()) if len(stored) else np.empty((0, 0))
