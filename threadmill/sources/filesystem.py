"""Small-file utilities for any Hadoop-compatible file system. Existing files are never modified."""

import json
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from threadmill.session import setting

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the names of the files and directories that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return (
        status.getPath().getName() for status in (() if statuses is None else statuses)
    )


def resolve_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute local path, or None if the path is not on a mounted file system."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def glob_mounted_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the local paths matching a glob, or an empty list if not on a mounted file system."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    if (hadoop_path.toUri().getScheme() or fs.getUri().getScheme()) != "file":
        return []
    return [
        status.getPath().toUri().getPath()
        for status in fs.globStatus(hadoop_path) or ()
    ]


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of a scan, without passing the list through Python."""
    spark = df.sparkSession
    to_scala_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray
    uris = to_scala_seq(df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def get_path_and_mtime(spark: SparkSession, uri: str) -> tuple[str, int]:
    """Return a file's URI-decoded path and its modification time in milliseconds."""
    fs, hadoop_path = get_fs_and_path(spark, getattr(spark._jvm, "java.net.URI")(uri))
    return hadoop_path.toString(), fs.getFileStatus(hadoop_path).getModificationTime()


def copy_to_visible(
    spark: SparkSession, pattern: str, target_dir: str, name: str
) -> list[str]:
    """Copy each matching `PARENT/FILE` to `target_dir/PARENT/FILE/name`; return the output globs."""
    source_fs, source_glob = get_fs_and_path(spark, pattern)
    statuses = list(source_fs.globStatus(source_glob) or ())
    for path in (status.getPath() for status in statuses):
        relative_path = f"{path.getParent().getName()}/{path.getName()}"
        target_fs, target_path = get_fs_and_path(
            spark, f"{target_dir}/{relative_path}/{name}"
        )
        file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            source_fs,
            path,
            target_fs,
            target_path,
            False,
            spark._jsc.hadoopConfiguration(),
        )
    return [f"{target_dir}/*/*/{name}"] if statuses else []


def atomic_move_into(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Atomically move a fully written directory into `target_dir`."""
    fs, source_path = get_fs_and_path(spark, source_dir)
    _, target_path = get_fs_and_path(spark, f"{target_dir}/{source_path.getName()}")
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"could not move {source_dir} into {target_dir}")


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory; rename it to the unused `path` on success, delete it on failure."""
    fs, target_path = get_fs_and_path(spark, path)
    _, staging_path = get_fs_and_path(
        spark, f"{fs.makeQualified(target_path).getParent()}/.{uuid.uuid4().hex}"
    )
    fs.mkdirs(staging_path)
    try:
        yield staging_path.toString()
        fs.createNewFile(staging_path.suffix("/_SUCCESS"))
        if fs.exists(target_path) or not fs.rename(staging_path, target_path):
            raise OSError(f"could not create {path}; is another job writing there?")
    finally:
        fs.delete(staging_path, True)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit parallel file listing to one task per core instead of one per directory."""
    return setting(
        spark, _LISTING_PARALLELISM_SETTING, str(spark.sparkContext.defaultParallelism)
    )


@dataclass(frozen=True)
class Journal:
    """An append-only log of numbered JSON files, where the latest entry is the current state.

    Entries are committed by rename, so readers never see a partial write.
    """

    spark: SparkSession
    path: str

    def last(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        sequence_number = self._last_number()
        if not sequence_number:
            return None
        fs, entry_path = get_fs_and_path(self.spark, self._note_path(sequence_number))
        stream = fs.open(entry_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add(self, entry: dict) -> None:
        """Append an entry to the journal."""
        fs, staging_path = get_fs_and_path(
            self.spark, f"{self.path}/{uuid.uuid4().hex}.draft"
        )
        stream = fs.create(staging_path, False)
        try:
            stream.write(bytearray(json.dumps(entry).encode()))
        finally:
            stream.close()
        _, entry_path = get_fs_and_path(
            self.spark, self._note_path(self._last_number() + 1)
        )
        if not fs.rename(staging_path, entry_path):
            raise OSError(
                f"could not add a note to {self.path}; is another job writing there?"
            )

    def _note_path(self, sequence_number: int) -> str:
        return f"{self.path}/{sequence_number:010d}.json"

    def _last_number(self) -> int:
        fs, pattern = get_fs_and_path(self.spark, f"{self.path}/*.json")
        statuses = fs.globStatus(pattern)
        if statuses is None or len(statuses) == 0:
            return 0
        return int(
            statuses[len(statuses) - 1].getPath().getName().removesuffix(".json")
        )
