"""Aggregates for nullable counters."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(counter: Column | str) -> Column:
    """Replace a null counter with 0."""
    return F.coalesce(counter, F.lit(0))


def total(counter: Column | str) -> Column:
    """Sum a counter over a group, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(counter))
