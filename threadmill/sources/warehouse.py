"""Access to the job output directory."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from threadmill.scratch import scratch_path
from threadmill.sources.filesystem import Journal
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.table import PARQUET, FileFormat, Table

_LOG = logging.getLogger(__name__)


class Warehouse:
    """Named outputs under a root path, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = path.rstrip("/") if path else scratch_path(spark, "warehouse")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self.path(name), file_format, partition_by)

    def keyed_table(
        self, name: str, keys: Sequence[str], file_format: FileFormat = PARQUET
    ) -> KeyedTable:
        """Return a handle to the named table, with `keys` as its merge keys."""
        return KeyedTable(self.spark, self.path(name), keys, file_format)

    def journal(self, name: str) -> Journal:
        """Return the named journal, which stores small metadata records."""
        return Journal(self.spark, self.path(name))

    def report(self, job: str, **metrics: object) -> None:
        """Log a job's metrics and append them to the `reports/JOB` journal."""
        _LOG.info("%s: %s", job, metrics)
        self.journal(f"reports/{job}").add(metrics)
