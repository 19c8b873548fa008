"""Column expressions for arrays of issue labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels with this prefix identify the component that an issue belongs to.
AREA_PREFIX = "area/"


def label_names(labels: str) -> Column:
    """Extract label names in their original order. A null array yields an empty array."""
    return F.coalesce(F.col(labels)["name"], F.array().cast("array<string>"))


def label_set(names: Column | str) -> Column:
    """Return the sorted, distinct, non-null names, so comparisons ignore order and duplicates."""
    return F.sort_array(F.array_distinct(F.array_compact(names)))


def known_area(names: Column | str) -> Column:
    """Return the issue's area label if it has exactly one, otherwise null."""
    areas = F.array_distinct(F.filter(names, lambda name: name.startswith(AREA_PREFIX)))
    return F.when(F.array_size(areas) == 1, F.get(areas, 0))
