"""Write many small Parquet partitions to a mounted file system using Arrow on the executors.

Without Hadoop's native library, Spark's writer spawns a `chmod` process for every directory, file
and checksum file, which takes far longer than writing a small file. Spark still shuffles and sorts
the rows, and the directory names match those produced by `partitionBy`.
"""

import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType

from threadmill.operators.shaping import quoted
from threadmill.session import limit_arrow_batch_size
from threadmill.sources.filesystem import resolve_mounted_path, new_folder

# Characters that Spark escapes in partition values, and its partition name for null or empty ones.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
# Below this row count, dictionary encoding and statistics cost a reader more than they save.
_SMALL_ROW_COUNT = 1000
# Without buffering, every page and page header of every column is a separate file system call.
_BUFFER_BYTES = 256 * 1024


def partition_dir_name(column: str, value: str | None) -> str:
    """Return the partition directory name that Spark uses for this value."""
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or _DEFAULT_PARTITION_NAME
    )
    return f"{column}={escaped}"


def _make_nullable(df: DataFrame) -> DataFrame:
    """Make nested fields nullable. Arrow cannot write a null struct with non-nullable fields."""
    schema = df.schema.toNullable()
    nested_fields = (
        field for field in schema if not isinstance(field.dataType, AtomicType)
    )
    return df.withColumns(
        {
            field.name: df[quoted(field.name)].cast(field.dataType)
            for field in nested_fields
        }
    )


def _split_by_partition(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split sorted batches by partition value, yielding (directory name, batch slice) pairs."""
    for batch in batches:
        runs = pc.run_end_encode(batch[column])
        data_batch = batch.drop_columns(column)
        ends = runs.run_ends.to_pylist()
        for value, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield partition_dir_name(column, value), data_batch.slice(
                start, end - start
            )


def _write_file(batches: Iterator[pa.RecordBatch], partition_dir: str) -> int:
    """Write this task's Parquet file and return its row count.

    The file stays hidden until fully written, and task retries use the same final name.
    """
    task_context = TaskContext.get()
    first_batch = next(batches)
    n_rows = 0
    os.makedirs(partition_dir, exist_ok=True)
    staging_path = f"{partition_dir}/.attempt-{task_context.taskAttemptId()}"
    is_large = len(first_batch) >= _SMALL_ROW_COUNT
    with (
        LocalFileSystem().open_output_stream(
            staging_path, buffer_size=_BUFFER_BYTES
        ) as stream,
        pq.ParquetWriter(
            stream,
            first_batch.schema,
            use_dictionary=is_large,
            write_statistics=is_large,
            write_page_checksum=True,
            store_schema=False,
        ) as writer,
    ):
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            n_rows += len(batch)
    os.rename(
        staging_path,
        f"{partition_dir}/part-{task_context.partitionId():05d}.snappy.parquet",
    )
    return n_rows


def write_partitioned_parquet(df: DataFrame, path: str, column: str) -> int:
    """Atomically write Parquet partitioned by a string column. `path` must not already exist.

    Small partitions get one file each; large ones are split across tasks. Returns the row count.
    """
    spark = df.sparkSession
    limit_arrow_batch_size(spark)
    with new_folder(spark, path) as staging_dir:
        root = resolve_mounted_path(spark, staging_dir)

        def write_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            n_rows = 0
            for dir_name, group in groupby(
                _split_by_partition(batches, column), itemgetter(0)
            ):
                n_rows += _write_file(map(itemgetter(1), group), f"{root}/{dir_name}")
            yield pa.record_batch({"n_rows": [n_rows]})

        sorted_df = (
            _make_nullable(df).hint("rebalance", column).sortWithinPartitions(column)
        )
        return sum(
            row.n_rows
            for row in sorted_df.mapInArrow(write_partitions, "n_rows long").collect()
        )
