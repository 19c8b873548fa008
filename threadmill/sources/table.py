"""Output tables stored as plain Parquet, JSON or CSV directories that any reader can open.

Tables are replaced using Spark's overwrite mode. A sidecar journal, `NAME.notes`, records the
schema when a write commits, so partial writes are detected and empty tables keep their schema. A
directory without a journal is not managed by this library and is never overwritten.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.operators.joins import lookup_join
from threadmill.operators.shaping import is_in_values
from threadmill.sources.filesystem import (
    Journal,
    exists,
    limit_listing_parallelism,
    resolve_mounted_path,
)
from threadmill.sources.parquet_folders import (
    partition_dir_name,
    write_partitioned_parquet,
)

# Skip Hadoop's checksum sidecar files on mounted file systems; Parquet has its own checksums.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the options needed for a lossless round trip."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def writer(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrameWriter:
        """Return a writer that gives small partitions one file and splits large ones across tasks."""
        df = df.hint("rebalance", *partition_by) if partition_by else df
        return (
            df.write.format(self.name)
            .options(**self.options)
            .partitionBy(*partition_by)
        )

    def load(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType,
        **options: str,
    ) -> DataFrame:
        """Read the given directories and conform the result to `schema`."""
        reader = spark.read.format(self.name).schema(schema)
        with limit_listing_parallelism(spark):
            df = reader.options(**self.options, **self.read_options, **options).load(
                list(paths)
            )
        return df.to(schema)


# Spark's text formats truncate timestamps to milliseconds by default.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat("json", TIMESTAMP_OPTIONS)


def _collect_repo_names(repos: DataFrame) -> list[str]:
    # Safe to collect: these are partition values, which Spark holds on the driver anyway.
    return [repo for (repo,) in repos.select("repo").dropna().distinct().collect()]


class WriteResult(NamedTuple):
    """The row count of a write and a lazy reader. No files are listed until `read` is called."""

    n_rows: int
    read: Callable[[], DataFrame]


@dataclass(frozen=True)
class Table:
    """A file-based table, optionally partitioned by non-null string columns.

    `replace`, `replace_repos` and `append` return the written rows, read back from storage.
    """

    spark: SparkSession
    path: str
    file_format: FileFormat = PARQUET
    partition_by: Sequence[str] = ()

    def version(self) -> str | None:
        """Return the unique ID of the latest write if it was committed, otherwise None."""
        return (self._notes.last() or {}).get("version")

    def exists(self) -> bool:
        """Return whether the table exists and its latest write was committed."""
        return self.version() is not None

    def read(self) -> DataFrame:
        """Read the entire table."""
        metadata = self._notes.last()
        if not metadata:
            raise FileNotFoundError(f"no finished table at {self.path}")
        df = self.file_format.load(
            self.spark, [self.path], StructType.fromJson(metadata["schema"])
        )
        # Spark reads empty-string partition values back as null.
        return (
            df.fillna("", metadata["partition_by"]) if metadata["partition_by"] else df
        )

    def read_repos(self, repos: DataFrame) -> DataFrame:
        """Read the partition of each listed `repo`, pruning all others."""
        return self.read().filter(is_in_values("repo", _collect_repo_names(repos)))

    def claim(self) -> None:
        """Mark a write as in progress. Fails if the path exists but has no journal."""
        if self._notes.last() is None and exists(self.spark, self.path):
            raise FileExistsError(f"{self.path} was not written by this library")
        self._notes.add({})

    def replace(self, df: DataFrame) -> DataFrame:
        """Like `write`, but return the written rows."""
        return self.write(df).read()

    def write(self, df: DataFrame) -> WriteResult:
        """Overwrite the entire table with `df`."""
        return self._write_whole(df, self.partition_by)

    def replace_repos(self, df: DataFrame, repos: DataFrame) -> DataFrame:
        """Like `write_repos`, but return the written rows. This lists every partition."""
        return self.write_repos(df, repos).read()

    def write_repos(self, df: DataFrame, repos: DataFrame) -> WriteResult:
        """Overwrite the partition of each listed `repo`, leaving the others untouched.

        A listed repo with no new rows is truncated. Dynamic partition overwrite only commits once
        all rows are written, so an earlier failure leaves the table unchanged.
        """
        if not self.exists():
            return self._write_whole(df, ["repo"])
        target_repos_df = repos.select("repo").distinct()
        schema = df.schema.toNullable()
        empty_repos = _collect_repo_names(
            target_repos_df.subtract(df.select("repo").distinct())
        )
        n_rows = self._overwrite(df, ["repo"], "dynamic", **_NO_CHECKSUM_FILES)
        if empty_repos:
            for repo in _collect_repo_names(
                self.read().filter(is_in_values("repo", empty_repos))
            ):
                self._overwrite_with_nothing(repo)
        self._finish(df, ["repo"])
        return WriteResult(
            n_rows,
            lambda: lookup_join(self.read(), target_repos_df, ["repo"], "left_semi").to(
                schema
            ),
        )

    def append(self, df: DataFrame, batch: int | str) -> DataFrame:
        """Append a batch in its own directory. Appending the same batch again overwrites it."""
        if not self.exists():
            self.claim()
        batch_dir = f"{self.path}/batch={batch}"
        self.file_format.writer(df).mode("overwrite").save(batch_dir)
        self._finish(df, ())
        return self.file_format.load(self.spark, [batch_dir], df.schema.toNullable())

    def _write_whole(self, df: DataFrame, partition_by: Sequence[str]) -> WriteResult:
        self.claim()
        supports_arrow_writer = self.file_format == PARQUET and len(partition_by) == 1
        if (
            supports_arrow_writer
            and resolve_mounted_path(self.spark, self.path)
            and not exists(self.spark, self.path)
        ):
            n_rows = write_partitioned_parquet(df, self.path, *partition_by)
        else:
            n_rows = self._overwrite(df, partition_by, "static")
        self._finish(df, partition_by)
        return WriteResult(n_rows, self.read)

    def _overwrite(
        self, df: DataFrame, partition_by: Sequence[str], mode: str, **options: str
    ) -> int:
        """Overwrite with Spark, counting rows after the last shuffle so retries don't double-count."""
        observation = Observation()
        rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
        writer = self.file_format.writer(
            rebalanced_df.observe(observation, F.count("*").alias("n"))
        )
        writer = writer.partitionBy(*partition_by).mode("overwrite")
        writer.options(partitionOverwriteMode=mode, **options).save(self.path)
        return observation.get.get("n", 0)

    def _overwrite_with_nothing(self, repo: str) -> None:
        """Truncate one partition without listing the rest. An empty partitioned write adds no files."""
        empty_df = self.spark.range(0).withColumn("repo", F.lit(repo))
        writer = (
            empty_df.write.partitionBy("repo")
            .options(**_NO_SUCCESS_FILE)
            .mode("overwrite")
        )
        partition_dir = f"{self.path}/{partition_dir_name('repo', repo)}"
        writer.option("partitionOverwriteMode", "static").parquet(partition_dir)

    def _finish(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        metadata = {
            "schema": df.schema.toNullable().jsonValue(),
            "partition_by": partition_by,
        }
        self._notes.add({"version": uuid.uuid4().hex, **metadata})

    @property
    def _notes(self) -> Journal:
        return Journal(self.spark, f"{self.path}.notes")
