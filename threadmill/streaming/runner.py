"""Utilities for reading a table as a stream and processing all available data.

These jobs use no watermarks, because a record may be refetched years later and must still be
processed. State is therefore stored in keyed tables, where each micro-batch reads only the
affected buckets and hot keys are split like any other key.
"""

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.joins import lookup_join
from threadmill.sources import filesystem
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]

# Process the backlog in several micro-batches of bounded size.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# By default, Spark skips files more than a week older than the newest file.
_NO_AGE_LIMIT = "100000d"


def _get_files_per_batch(n_files: int) -> int:
    """Size batches to avoid an extra remainder batch, which would rewrite as much as a full one."""
    even_size = math.ceil(n_files / MIN_BATCHES)
    max_size = (n_files - 1) // (MIN_BATCHES - 1)
    return max(min(even_size, max_size, MAX_FILES_PER_BATCH), 1)


class StreamJob(Warehouse):
    """The inputs, tables and checkpoint of one streaming job, under `streams/NAME`."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, name: str
    ):
        super().__init__(spark, Warehouse(spark, out_dir).path(f"streams/{name}"))
        self.tracker = Tracker(spark, data_dir)

    def stream(self, name: str, without: Sequence[str] = ()) -> DataFrame:
        """Read a tracker table as a stream, dropping the columns in `without`.

        Spark tracks files only by path, but the crawler overwrites the same path on retry. Each
        file version (path, size and modification time) is therefore ingested into the job's inbox
        directory exactly once, regardless of age, and the stream reads from that directory.
        """
        inbox_dir = self.path(f"inbox/{name}")
        df = self.tracker.read_with_origin(name).drop(*without)
        n_files = self._take_in(df, inbox_dir)
        return (
            self.spark.readStream.schema(df.drop("file_id", "modified_at").schema)
            .option("maxFilesPerTrigger", _get_files_per_batch(n_files))
            .option("maxFileAge", _NO_AGE_LIMIT)
            .parquet(f"{inbox_dir}/*/rows")
        )

    def catch_up(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Process all data available since the last checkpoint in micro-batches, then stop.

        If no data has ever arrived, one empty batch is processed to create the job's tables.
        """
        query = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(handler)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _take_in(self, df: DataFrame, inbox_dir: str) -> int:
        """Ingest rows from new file versions into the inbox and return the number of files written.

        The rows and their file version manifest are committed together by one atomic rename.
        """
        versions = df.groupBy("file_id", "modified_at").count()
        is_initialized = any(filesystem.glob_names(self.spark, f"{inbox_dir}/*"))
        if is_initialized:
            ingested = self.spark.read.schema(versions.schema).parquet(
                f"{inbox_dir}/*/versions"
            )
            versions = versions.join(ingested, "file_id", "left_anti")
        staging_dir = self.path(f"drafts/{uuid.uuid4().hex}")
        versions.write.parquet(f"{staging_dir}/versions")
        versions = self.spark.read.schema(versions.schema).parquet(
            f"{staging_dir}/versions"
        )
        n_rows, min_mtime = versions.agg(
            F.sum("count"), F.unix_micros(F.min("modified_at"))
        ).first()
        if is_initialized and not n_rows:
            return 0
        # This filter lets Spark prune older files without opening them.
        recent = df.filter(
            F.col("modified_at") >= F.timestamp_micros(F.lit(min_mtime or 0))
        )
        new_rows = lookup_join(recent, versions, ["file_id"], "left_semi").drop(
            "file_id", "modified_at"
        )
        rows_per_file = math.ceil((n_rows or 1) / (2 * MIN_BATCHES))
        new_rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{staging_dir}/rows"
        )
        n_files = sum(
            1 for _ in filesystem.glob_names(self.spark, f"{staging_dir}/rows/part-*")
        )
        filesystem.atomic_move_into(self.spark, staging_dir, inbox_dir)
        return n_files
