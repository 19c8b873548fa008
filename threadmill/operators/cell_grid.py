"""A two-level residual quantizer that represents many cells with few stored vectors.

Each cell centroid is a region centroid plus an offset from a codebook shared by all regions
(Babenko and Lempitsky, 2016). For n rows there are about n^(1/3) regions and n^(1/6) offsets,
giving sqrt(n) cells at any scale. Thirty billion rows need about 3,000 vectors per task.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators import centres
from threadmill.operators.matrices import to_list_array, unit_matrix, normalize_rows
from threadmill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CellGrid:
    """A quantizer where cell `r * len(offsets) + o` has direction `regions[r] + offsets[o]`."""

    regions: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, key: str, n_rows: int) -> "CellGrid":
        """Cluster the normalized vectors into regions, then their residuals into offsets."""
        regions, sizes = centres.fit_coarse_cells(
            df, key, n_rows, math.ceil(n_rows ** (1 / 3))
        )
        explained = sizes @ (regions**2).sum(axis=1) / max(n_rows, 1)

        def compute_residuals(vectors: pa.Array) -> np.ndarray:
            points = unit_matrix(vectors)
            points -= regions[
                centres.closest_centres(points, normalize_rows(regions), 1).ravel()
            ]
            return normalize_rows(points, out=points)

        n_offsets = math.ceil(n_rows ** (1 / 6))
        directions, _ = centres.fit_coarse_cells(
            df, key, n_rows, n_offsets, directions=compute_residuals
        )
        return cls(regions, math.sqrt(max(1 - explained, 0)) * directions)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "CellGrid":
        """Load a grid written by `save`."""
        return cls(
            *(
                centres.load_centres(warehouse.table(name))
                for name in ("regions", "offsets")
            )
        )

    def save(self, warehouse: Warehouse) -> None:
        """Write the two codebooks to the `regions` and `offsets` tables."""
        centres.save_centres(warehouse.table("regions"), self.regions)
        centres.save_centres(warehouse.table("offsets"), self.offsets)

    def __len__(self) -> int:
        return len(self.regions) * len(self.offsets)

    def closest(self, points: np.ndarray, n: int) -> np.ndarray:
        """Return the IDs of the `n` cells nearest to each point, nearest first."""
        squared_norms = np.add.outer(
            (self.regions**2).sum(axis=1), (self.offsets**2).sum(axis=1)
        )
        cell_norms = np.sqrt(
            np.maximum(squared_norms + 2 * self.regions @ self.offsets.T, 1e-12)
        )

        def negative_similarity(chunk: np.ndarray) -> np.ndarray:
            dot_products = (chunk @ self.regions.T)[:, :, None] + (
                chunk @ self.offsets.T
            )[:, None]
            return -(dot_products / cell_norms).reshape(len(chunk), len(self))

        return centres.argmin_n(points, len(self), negative_similarity, n)

    def nearest_cells(self, n: int) -> Column:
        """Return a column with the IDs of the `n` cells nearest to each row's `vector`."""

        @F.arrow_udf("array<int>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            return to_list_array(self.closest(unit_matrix(vectors), n))

        return find_nearest_cells.asNondeterministic()("vector")
