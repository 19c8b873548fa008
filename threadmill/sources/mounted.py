"""Distributed listing and reading of many small files on a mounted file system.

Spark's built-in file sources collect every file path on the driver before reading. Here the driver
only holds the directory paths.
"""

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.shaping import create_local_dataframe
from threadmill.scratch import materialize_with_metric
from threadmill.session import BATCH_BYTES

SCHEME = "file:"

_LISTING_BATCH_SIZE = 10_000
# Target bytes read per task, where opening a file counts as `_OPEN_COST_BYTES`.
_TASK_BYTES = 128 * 1024 * 1024
_OPEN_COST_BYTES = 4096
# Characters that Spark escapes when converting a file path to a URI.
_URI_ESCAPE_PATTERN = re.compile(r"""[\x00-\x20\x7f-\x9f\s"#%<>?\[\\\]^`{|}]""")


def _iter_visible_paths(match: str) -> Iterator[str]:
    """Yield a directory's direct children, or the path itself for a file, skipping hidden names."""
    directory, file_name = (
        (match, None) if os.path.isdir(match) else os.path.split(match)
    )
    for name in (
        [file_name] if file_name else (entry.name for entry in os.scandir(directory))
    ):
        is_hidden = name.startswith(".") or (name.startswith("_") and "=" not in name)
        if not (is_hidden or name.endswith("._COPYING_")):
            yield f"{directory}/{name}"


def _get_file_metadata(path: str) -> dict:
    file_stat = os.stat(path)
    return {
        "path": SCHEME + path,
        "uri": SCHEME + _URI_ESCAPE_PATTERN.sub(lambda match: quote(match[0]), path),
        "size": file_stat.st_size,
        "ms": file_stat.st_mtime_ns // 1_000_000,
    }


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    directories = (
        directory for batch in batches for directory in batch["folder"].to_pylist()
    )
    paths = filter(
        os.path.isfile, chain.from_iterable(map(_iter_visible_paths, directories))
    )
    while path_batch := list(islice(paths, _LISTING_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(list(map(_get_file_metadata, path_batch)))


def _read_file_content(path: str) -> Column:
    @F.arrow_udf("binary")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            contents, n_bytes = [], 0
            for file_path in paths.to_pylist():
                if n_bytes >= BATCH_BYTES:
                    yield pa.array(contents, pa.binary())
                    contents, n_bytes = [], 0
                contents.append(Path(file_path.removeprefix(SCHEME)).read_bytes())
                n_bytes += len(contents[-1])
            yield pa.array(contents, pa.binary())

    return read(path)


def scan_mounted(spark: SparkSession, directories: Sequence[str]) -> DataFrame:
    """Return `path`, `payload`, `modified_at` and `file_id` for each file in the directories.

    Values match Spark's built-in scan. Files are listed eagerly but only opened for `payload`.
    """
    n_cores = spark.sparkContext.defaultParallelism
    directories_df = create_local_dataframe(
        spark, "folder string", folder=directories
    ).repartition(n_cores, "folder")
    files_df, n_bytes = materialize_with_metric(
        directories_df.mapInArrow(
            _list_files, "path string, uri string, size long, ms long"
        ),
        F.sum(F.col("size") + _OPEN_COST_BYTES),
    )
    modified_at = F.timestamp_millis("ms")
    file_id = F.when(F.col("size") > 0, F.xxhash64("uri", "size", modified_at))
    return files_df.repartition(
        max((n_bytes or 0) // _TASK_BYTES, n_cores), "uri"
    ).select(
        "path",
        _read_file_content("path").cast("string").alias("payload"),
        modified_at.alias("modified_at"),
        file_id.otherwise(F.xxhash64("path", "ms")).alias("file_id"),
    )
