"""Spark session setup and concurrent execution of actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Approximate size of the Arrow batches Spark sends to Python. A single large row can exceed it.
BATCH_BYTES = 4 * 1024 * 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. They also run in any other session.

    Leave `master` unset under `spark-submit`.
    """
    builder = SparkSession.builder.appName("threadmill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. Only the thread that changed it restores it."""
    previous_value = spark.conf.get(name)
    if previous_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size, unless the user has configured one.

    Several copies of each batch are held off-heap and in Python, so Spark's 64 MB default can
    exhaust a small executor's memory. The setting is only read at execution time, so it cannot be
    restored here.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def run_in_parallel(*actions: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks do not idle the cluster.

    The actions inherit the caller's job group. Exceptions are raised only after all actions finish.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
