"""DataFrame helpers shared by the corpus operators, using only built-in Spark functions.

Operators compute results on narrow tables and join them back to the documents. The join key is
`doc_key`, so null or duplicate `doc_id` values are safe: rows with the same id and text count as
one document and get the same result, while all other rows are distinct documents.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.scratch import Workspace


def doc_key() -> Column:
    """Return the `doc` struct (id, text hash), which defines the corpus order, null ids first."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias("doc")


def digest(text: Column | str) -> Column:
    """Return the SHA-256 hash of a text, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def append_or_replace_columns(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Append columns, dropping any existing columns with the same names."""
    struct_col = unique_column_name(df, "results")
    struct_expr = F.struct(*(value.alias(name) for name, value in columns.items()))
    return flatten_struct(df.withColumn(struct_col, struct_expr), struct_col)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Append a struct's fields as columns, dropping the struct and any same-named columns."""
    fields = df.schema[struct_col].dataType.names
    return df.drop(*fields).select("*", f"{struct_col}.*").drop(struct_col)


def literal_table(
    spark: SparkSession, schema: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as a literal."""
    records = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records))


def sorted_with_ids(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str
) -> DataFrame:
    """Add non-consecutive ids increasing with `order_by`. Materialize the result for stable ids."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(id_col, F.monotonically_increasing_id())


def add_row_numbers(
    workspace: Workspace, df: DataFrame, order_by: Sequence[Column | str], id_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers by `order_by`; return the result and its row count.

    Rows are range-partitioned, and only per-partition statistics are collected to the driver.
    """
    sorted_df = workspace.store(
        sorted_with_ids(df, order_by, id_col).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partitions = sorted(
        sorted_df.groupBy("range").agg(F.min(id_col), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partitions), initial=0)
    offset_by_pid = {
        pid: start - min_id for (pid, min_id, _), start in zip(partitions, starts)
    }
    offsets = [
        offset_by_pid.get(pid, 0) for pid in range(max(offset_by_pid, default=0) + 1)
    ]
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "range")
    n_rows = sum(size for _, _, size in partitions)
    return sorted_df.withColumn(id_col, F.col(id_col) + offset).drop("range"), n_rows


def merge_spans(spans: DataFrame, min_length: int = 1) -> DataFrame:
    """Merge overlapping or adjacent spans (`doc`, `start`, `end`).

    Return one sorted `spans` array per `doc`. Merged spans shorter than `min_length` are dropped.
    """
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = F.when(F.col("start") <= prev_max_end, None).otherwise(
        F.col("start")
    )
    return (
        spans.select("doc", "start", "end")
        .distinct()
        .withColumn("opens", merged_start)
        .withColumn("opens", F.max("opens").over(doc_window))
        .groupBy("doc", F.col("opens").alias("start"))
        .agg(F.max("end").alias("end"))
        .filter(F.col("end") - F.col("start") >= min_length)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
