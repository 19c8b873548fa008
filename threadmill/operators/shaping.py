"""Row-wise column and schema transformations."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from threadmill.functions.times import parse_iso_time


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats dots and special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def is_in_values(name: str, values: Iterable[str]) -> Column:
    """Build an IN predicate in a single JVM call; `isin` makes several calls per value."""
    literals = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS STRING)" for value in values
    )
    return F.expr(f"{quoted(name)} IN ({literals})" if literals else "false")


def _leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *subpath) for subpath in _leaf_paths(field.dataType)
            )
        else:
            yield (field.name,)


def flatten_records(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten nested structs into columns named by field path. Arrays are not exploded."""
    paths = list(_leaf_paths(df.schema))
    duplicate_names = [
        name for name, n in Counter(map(sep.join, paths)).items() if n > 1
    ]
    if duplicate_names:
        raise ValueError(f"several fields would be named {', '.join(duplicate_names)}")
    return df.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted(sep.join(path))}"
            for path in paths
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _cast_from_string(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return column
    if isinstance(data_type, TimestampType):
        return parse_iso_time(F.trim(column))
    if isinstance(data_type, IntegralType):
        return F.regexp_replace(F.trim(column), r"\.0+\z", "").try_cast(data_type)
    return F.trim(column).try_cast(data_type)


def coerce_types(df: DataFrame, schema: str) -> DataFrame:
    """Cast string columns to the types in a DDL schema. Invalid values become null.

    Values are trimmed unless the target type is string. Integer columns accept values like `3.0`.
    """
    fields = StructType.fromDDL(schema)
    return df.withColumns(
        {
            field.name: _cast_from_string(F.col(quoted(field.name)), field.dataType)
            for field in fields
        }
    )


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every filter that references it.
    Generators block this optimization, so the value is exploded from a single-element array.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def row_digest(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns for row-level change detection.

    Spark's hash skips nulls, so a null indicator is included for each column. Nested values are
    hashed as JSON.
    """
    hash_inputs = []
    for field in df.schema:
        name = quoted(field.name)
        is_atomic = isinstance(field.dataType, AtomicType)
        hash_inputs += [f"{name} IS NULL", name if is_atomic else f"to_json({name})"]
    return F.expr(f"xxhash64({', '.join(hash_inputs)})")


def sum_of_hashes(*columns: Column | str) -> Column:
    """Aggregate a group's rows into an order-independent checksum."""
    return F.sum(F.xxhash64(*columns).cast("decimal(38, 0)"))


def create_local_dataframe(
    spark: SparkSession, schema: str, **columns: Sequence
) -> DataFrame:
    """Create a small DataFrame from lists, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(pa.table(columns), StructType.fromDDL(schema))
