"""Ranking and row numbering that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.operators.joins import lookup_join
from threadmill.operators.shaping import create_local_dataframe
from threadmill.scratch import materialize

# Sets the largest per-group row limit that Spark applies before the shuffle.
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, ranked from 1.

    Each input partition is limited to `n` rows per group before the shuffle, so a large group
    costs no more than a small one. By default, this optimization applies for `n` up to 1000.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the highest `order_by` values."""
    return top_n(df, keys, [F.desc(column) for column in order_by], 1, "_age").drop(
        "_age"
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], index_col: str = "row_index"
) -> DataFrame:
    """Add a consecutive, zero-based row index. `order_by` must uniquely identify each row.

    Rows are range-partitioned, then sorted and numbered within each partition. Only one summary
    row per partition is collected to the driver to compute the partition offsets.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = create_local_dataframe(
        df.sparkSession,
        "_range int, _shift bigint",
        _range=[partition_id for partition_id, _, _ in partition_stats],
        _shift=[
            start - first_id for (_, first_id, _), start in zip(partition_stats, starts)
        ],
    )
    return (
        sorted_df.join(F.broadcast(offsets), "_range")
        .withColumn(index_col, F.col("_id") + F.col("_shift"))
        .drop("_range", "_id", "_shift")
    )


def with_group_index(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Add a global `row_index`, a zero-based index within each group, and `group_size`."""
    indexed = with_row_index(df, [*group_by, *order_by])
    group_stats = indexed.groupBy(*group_by).agg(
        F.min("row_index").alias("_start"), F.count("*").alias("group_size")
    )
    return (
        lookup_join(indexed, group_stats, group_by)
        .withColumn(index_col, F.col("row_index") - F.col("_start"))
        .drop("_start")
    )


def nth_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    positions: Sequence[int],
) -> DataFrame:
    """Return the rows at the given zero-based positions in each group, with a `position` column."""
    limit = max(positions, default=-1) + 1
    if limit < int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        indexed = top_n(df, group_by, order_by, limit, "position")
        indexed = indexed.withColumn("position", F.col("position").cast("bigint") - 1)
    else:
        indexed = with_group_index(df, group_by, order_by, "position").drop(
            "row_index", "group_size"
        )
    return indexed.filter(F.col("position").isin(list(positions)))


def exact_median(
    df: DataFrame, group_by: Sequence[str], value_col: str, row_key: str
) -> DataFrame:
    """Compute each group's exact `median`, ignoring nulls. `row_key` must be unique within a group.

    Spark's built-in `median` buffers all of a group's values in a single task. This uses a
    distributed sort instead and selects the middle one or two values by position.
    """
    values = df.select(*group_by, value_col, row_key).dropna(subset=[value_col])
    indexed = with_group_index(values, group_by, [value_col, row_key], "_position")
    mid_offset = F.abs(2 * F.col("_position") + 1 - F.col("group_size"))
    return (
        indexed.filter(mid_offset <= 1)
        .groupBy(*group_by)
        .agg(F.avg(value_col).alias("median"))
    )
