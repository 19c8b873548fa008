"""Joins that stay parallel when join keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.times import DAY, time_bucket
from threadmill.operators.shaping import union_by_name
from threadmill.scratch import materialize


def _forget_partitioning(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(key, F.when(F.isnotnull(key), F.col(key)))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to a lookup table that has one row per join key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed join
    partitions. It skips skew handling when the join would share its shuffle with an upstream or
    downstream window or aggregate on the same keys. Wrapping a key in an identity expression
    keeps those shuffles separate.
    """
    joined = df.join(_forget_partitioning(lookup_df, keys[-1]), list(keys), how)
    return _forget_partitioning(joined, keys[-1])


def with_group_total(
    df: DataFrame, group_cols: Sequence[str], value: Column | str
) -> DataFrame:
    """Add `group_total`, the sum of `value` over each row's group.

    A window would shuffle each group into a single task. Instead, the input is materialized once
    and the totals are joined back to it, so only the totals need to move.
    """
    df = materialize(df)
    return lookup_join(
        df, df.groupBy(*group_cols).agg(F.sum(value).alias("group_total")), group_cols
    )


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    bucket_seconds: int = DAY,
) -> DataFrame:
    """Add a `version` struct with the latest version of each event's key at or before its time.

    Rows are bucketed by time. A window over one row per key and bucket finds the version in effect
    at the start of each bucket, so events only need the versions in their own bucket. This spreads
    a hot key across its buckets, and no event is paired with more than one version.
    """
    value_cols = [name for name in versions.columns if name not in (key, version_time)]
    bucketed_versions = versions.select(
        key,
        time_bucket(version_time, bucket_seconds).alias("_slot"),
        F.struct(version_time, *value_cols).alias("version"),
    )
    bucketed_events = events.withColumns(
        {"_slot": time_bucket(event_time, bucket_seconds), "_is_event": F.lit(True)}
    )
    prior_buckets_window = (
        Window.partitionBy(key)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_start_versions = (
        union_by_name([bucketed_versions, bucketed_events.select(key, "_slot")])
        .groupBy(key, "_slot")
        .agg(F.max("version").alias("version"))
        .withColumn("version", F.max("version").over(prior_buckets_window))
        .filter(F.col("version").isNotNull())
    )
    as_of_window = (
        Window.partitionBy(key, "_slot")
        .orderBy(F.coalesce(event_time, F.col("version")[version_time]), "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([bucketed_events, bucketed_versions, bucket_start_versions])
        .withColumn("version", F.max("version").over(as_of_window))
        .filter("_is_event")
        .drop("_slot", "_is_event")
    )
