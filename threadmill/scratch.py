"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from threadmill.session import setting
from threadmill.sources.filesystem import get_fs_and_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_DROP_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet options for text-heavy data that is read in full, where dictionary encoding and column
# statistics are not worth the overhead.
PLAIN_ENCODING_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="threadmill-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory, namespaced by application id."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{_get_checkpoint_dir(spark)}/threadmill-{app_id}/{purpose}-{uuid.uuid4().hex}"
    )


def _write_and_read(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Compute a DataFrame once, write it to the checkpoint directory and read it back.

    This truncates the lineage and keeps nondeterministic results stable. The Parquet copy also
    lets downstream steps prune columns and plan joins from its actual size.
    """
    return _write_and_read(rows, scratch_path(rows.sparkSession, "step"), **options)


def materialize_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, float | None]:
    """Like `materialize`, but also return an aggregate metric without a second pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


class Workspace:
    """Context manager that stores a long job's intermediate results and deletes them on exit.

    Results are written to a new subdirectory of the checkpoint directory, and only that
    subdirectory is deleted. A materialized result is never recomputed, so its upstream shuffle
    files are cleaned up as soon as it is written.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_path(spark, "workspace")
        self._numbers = count()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, path = get_fs_and_path(self._spark, self._folder)
        fs.delete(path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame that is read only inside the `with` block."""
        with setting(self._spark, _DROP_SHUFFLES_SETTING, "true"):
            return _write_and_read(rows, f"{self._folder}/step-{next(self._numbers)}")

    def store_and_count(
        self, rows: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Like `store`, but also count all rows, or only those matching `condition`."""
        observation = Observation()
        metric = F.count("*") if condition is None else F.count_if(condition)
        materialized = self.store(rows.observe(observation, metric.alias("n")))
        return materialized, observation.get.get("n", 0)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like `store`, but the result remains readable after the `with` block exits."""
        with setting(self._spark, _DROP_SHUFFLES_SETTING, "true"):
            return materialize(rows)
