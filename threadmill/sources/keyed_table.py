"""Keyed tables with atomic merges, used for job state and collections.

Rows are hash-bucketed by key. An update reads only the affected buckets and rewrites them to
`TABLE/WRITE_ID/bucket=N`; it commits by adding a manifest of those directories to the journal.
Reads scan the directories in the manifest, so they see a snapshot unaffected by later writes. Files
are never deleted. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.operators.ranking import get_latest_records
from threadmill.scratch import materialize, materialize_with_metric
from threadmill.sources.filesystem import Journal, glob_names
from threadmill.sources.table import PARQUET, FileFormat

# Maximum number of replaced keys to broadcast to the tasks that copy the retained rows.
_MAX_BROADCAST_KEYS = 2_000_000
# Buckets that average more files than this are compacted with a shuffle.
_MAX_FILES_PER_BUCKET = 8


def _drop_superseded(
    df: DataFrame,
    other_df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[Column | str],
    wins_ties: bool,
) -> DataFrame:
    """Drop rows that are outranked on `order_by` by a row of `other_df` with the same key."""
    key = F.struct(*key_columns)
    rank = F.struct(*order_by) if order_by else F.lit(0)
    is_superseded = rank < F.col("_rank") if wins_ties else rank <= F.col("_rank")
    ranked_df = other_df.select(key.alias("_key"), rank.alias("_rank"))
    return df.join(ranked_df, (key == F.col("_key")) & is_superseded, "left_anti")


@dataclass(frozen=True)
class KeyedTable:
    """A hash-bucketed table whose bucket count is `spark.sql.shuffle.partitions` at creation."""

    spark: SparkSession
    path: str
    keys: Sequence[str]
    file_format: FileFormat = PARQUET

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._journal.last() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        manifest = self._note()
        return self._scan(manifest, range(len(manifest["buckets"])))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the buckets that the keys in `df` hash to."""
        manifest = self._note()
        return self._scan(manifest, self._count_by_bucket(manifest, df))

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the entire table with `df`."""
        self._write(self._first_note(df, batch), df, ())

    def replace_widened(
        self, df: DataFrame, add_columns: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Like `replace(add_columns(df))`, for added columns that are too large to shuffle.

        The columns are computed at write time, after the rows are shuffled into buckets.
        """
        manifest = self._first_note(add_columns(df), None)
        bucketed_df = df.withColumn("bucket", self._bucket(manifest)).hint(
            "rebalance", "bucket"
        )
        self._save(
            manifest, add_columns(bucketed_df.sortWithinPartitions("bucket")), ()
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without reading or rewriting existing data."""
        if self.exists():
            self._write(self._note(), df, ())
        else:
            self.replace(df)

    def merge(
        self, df: DataFrame, delete_keys_df: DataFrame, batch: int | None = None
    ) -> None:
        """Delete existing rows that match `delete_keys_df` on all its columns, and insert `df`.

        Those columns must include the table's keys. Replaying the most recently merged streaming
        `batch` is a no-op.
        """
        if not self.exists():
            self.replace(df, batch)
            return
        manifest = self._note()
        if batch is None or batch != manifest["batch"]:
            affected_buckets = self._count_by_bucket(manifest, delete_keys_df)
            distinct_keys_df = delete_keys_df.select(
                F.struct("*").alias("_gone")
            ).distinct()
            join_condition = F.struct(*delete_keys_df.columns) == F.col("_gone")
            retained_df = self._scan(manifest, affected_buckets).join(
                distinct_keys_df, join_condition, "left_anti"
            )
            self._write(
                {**manifest, "batch": batch},
                retained_df.union(self._conform(manifest, df)),
                affected_buckets,
            )

    def merge_wide(self, df: DataFrame, delete_keys_df: DataFrame) -> None:
        """Like `merge`, but optimized for wide rows by looking up the matching keys first.

        If there are few enough to broadcast, the retained rows are rewritten without a shuffle.
        """
        if not self.exists():
            self.replace(df)
            return
        manifest = self._note()
        affected_buckets = self._count_by_bucket(manifest, delete_keys_df)
        existing_df = self._scan(manifest, affected_buckets)
        key = F.struct(*delete_keys_df.columns)
        intersection_df = existing_df.select(key.alias("_gone")).intersect(
            delete_keys_df.select(key)
        )
        matched_keys_df, n_matched = materialize_with_metric(
            intersection_df, F.count("*")
        )
        needs_compaction = len(existing_df.inputFiles()) > _MAX_FILES_PER_BUCKET * len(
            affected_buckets
        )
        if n_matched > _MAX_BROADCAST_KEYS or needs_compaction:
            self.merge(df, delete_keys_df)
            return
        retained_df = existing_df.join(
            F.broadcast(matched_keys_df), key == F.col("_gone"), "left_anti"
        )
        retained_df = retained_df.withColumn("bucket", self._bucket(manifest))
        incoming_df = self._conform(manifest, df).withColumn(
            "bucket", self._bucket(manifest)
        )
        self._save(
            {**manifest, "batch": None},
            retained_df.union(incoming_df.hint("rebalance", "bucket")),
            affected_buckets,
        )

    def newer(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str] = (),
        also_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the latest row per key by `order_by`, if it is new or supersedes the existing row.

        Existing rows win ties, so without `order_by` only rows with new keys are returned.
        `also_by` lists additional columns to include in the deduplication key.
        """
        key_columns = [*self.keys, *also_by]
        if not self.exists():
            return materialize(
                get_latest_records(df, key_columns, order_by or key_columns)
            )
        incoming_df, existing_df, _ = self._meet(
            get_latest_records(df, key_columns, order_by or key_columns)
        )
        return _drop_superseded(
            incoming_df, existing_df, key_columns, order_by, wins_ties=False
        )

    def upsert(self, df: DataFrame, order_by: Sequence[Column | str] = ()) -> DataFrame:
        """Upsert and return the rows that `newer` would select. This operation is idempotent."""
        incoming_df = get_latest_records(df, self.keys, order_by or self.keys)
        if not self.exists():
            self.replace(incoming_df)
            return self.read()
        manifest = self._note()
        incoming_df, existing_df, affected_buckets = self._meet(
            self._conform(manifest, incoming_df)
        )
        upserts_df = _drop_superseded(
            incoming_df, existing_df, self.keys, order_by, wins_ties=False
        )
        if order_by:
            retained_df = _drop_superseded(
                existing_df, incoming_df, self.keys, order_by, wins_ties=True
            )
            self._write(manifest, retained_df.union(upserts_df), affected_buckets)
        else:
            self.append(upserts_df)
        return upserts_df

    def delete(self, predicate: Column | str) -> int:
        """Delete the rows that match `predicate` and return the number deleted."""
        predicate = F.expr(predicate) if isinstance(predicate, str) else predicate
        manifest = self._note()
        bucket_counts = self._count_by_bucket(manifest, self.read().filter(predicate))
        if bucket_counts:
            self._write(
                manifest,
                self._scan(manifest, bucket_counts).filter(~predicate.eqNullSafe(True)),
                bucket_counts,
            )
        return sum(bucket_counts.values())

    def _meet(self, df: DataFrame) -> tuple[DataFrame, DataFrame, set[int]]:
        """Return the materialized input, the existing rows in its buckets, and the bucket IDs."""
        manifest = self._note()
        df, affected_buckets = materialize_with_metric(
            df, F.collect_set(self._bucket(manifest))
        )
        return df, self._scan(manifest, affected_buckets), set(affected_buckets)

    def _bucket(self, manifest: dict) -> Column:
        schema = StructType.fromJson(manifest["schema"])
        keys = (F.col(key).cast(schema[key].dataType) for key in self.keys)
        return F.pmod(F.xxhash64(*keys), len(manifest["buckets"]))

    def _count_by_bucket(self, manifest: dict, df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(self._bucket(manifest)).count().collect())

    def _scan(self, manifest: dict, buckets: Collection[int]) -> DataFrame:
        paths = [
            f"{self.path}/{write_id}/bucket={bucket}"
            for bucket in buckets
            for write_id in manifest["buckets"][bucket]
        ]
        schema = StructType.fromJson(manifest["schema"])
        return self.file_format.load(
            self.spark, paths, schema, recursiveFileLookup="true"
        )

    def _conform(self, manifest: dict, df: DataFrame) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return df.to(schema)

    def _write(self, manifest: dict, df: DataFrame, rewritten: Collection[int]) -> None:
        """Write `df`, overwriting the `rewritten` buckets and appending to the others."""
        bucketed_df = self._conform(manifest, df).withColumn(
            "bucket", self._bucket(manifest)
        )
        self._save(manifest, bucketed_df.hint("rebalance", "bucket"), rewritten)

    def _save(
        self, manifest: dict, bucketed_df: DataFrame, rewritten: Collection[int]
    ) -> None:
        """Like `_write`, but without a shuffle, for rows that already have a `bucket` column."""
        write_id = uuid.uuid4().hex[:12]
        self.file_format.writer(bucketed_df).partitionBy("bucket").save(
            f"{self.path}/{write_id}"
        )
        written_dirs = set(glob_names(self.spark, f"{self.path}/{write_id}/bucket=*"))
        buckets = [
            ([] if bucket in rewritten else previous_ids)
            + [write_id] * (f"bucket={bucket}" in written_dirs)
            for bucket, previous_ids in enumerate(manifest["buckets"])
        ]
        self._journal.add({**manifest, "buckets": buckets})

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/journal")

    def _first_note(self, df: DataFrame, batch: int | None) -> dict:
        n_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        schema = df.schema.toNullable().jsonValue()
        return {"schema": schema, "buckets": [[]] * n_buckets, "batch": batch}

    def _note(self) -> dict:
        manifest = self._journal.last()
        if manifest is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return manifest
