"""Bounded samples of labelled rows, for fitting classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, max_rows: int, *key_columns: str) -> DataFrame:
    """Return a deterministic sample of up to `max_rows` rows with the lowest key hashes.

    `df` should be materialized and have unique keys. It is pre-filtered to about twice the sample
    size so that few rows reach the final top-k task.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(*key_columns), 1)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**63 <= fraction)
        .orderBy(key_hash, *key_columns)
        .limit(max_rows)
    )
