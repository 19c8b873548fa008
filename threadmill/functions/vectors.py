"""Checks and measures of `array<float>` columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The number of elements in a text embedding.
DIMENSION = 768


def is_finite(vector: Column | str) -> Column:
    """Check whether the vector is non-null and has no null, NaN or infinite elements.

    `array_contains` returns null when an element is null, and NaN sorts above infinity. Unlike
    `forall`, these functions use codegen rather than being interpreted for every element.
    """
    no_null_or_neg_inf = F.array_contains(
        vector, F.lit(-math.inf).cast("float")
    ).eqNullSafe(False)
    return no_null_or_neg_inf & F.coalesce(F.array_max(vector) < math.inf, F.lit(True))


def is_nonzero(finite_vector: Column | str) -> Column:
    """Check whether a finite vector has a nonzero element. Returns null for an empty vector."""
    return (F.array_max(finite_vector) != 0) | (F.array_min(finite_vector) != 0)


def is_zero(vector: Column | str) -> Column:
    """Check whether the vector is non-empty and all of its elements are zero."""
    return is_nonzero(vector).eqNullSafe(False) & is_finite(vector)


def vector_validation_error(vector: Column | str, dimension: int = DIMENSION) -> Column:
    """Return an error code if the vector is invalid for a collection of `dimension`, else null."""
    return (
        F.when(F.isnull(vector), "null_vector")
        .when(F.array_size(vector) != dimension, "wrong_dimension")
        .when(~is_finite(vector), "not_finite")
    )


def is_searchable(vector: Column | str, dimension: int = DIMENSION) -> Column:
    """Check whether the vector is valid for `dimension` and nonzero, as cosine similarity needs."""
    return vector_validation_error(vector, dimension).isNull() & is_nonzero(vector)


def vector_digest(*columns: str) -> Column:
    """Hash a vector and its scope to a 128-bit key, much cheaper to shuffle than the vector."""
    return F.struct(F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns))


def norm(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
