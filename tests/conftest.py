import os
from contextlib import contextmanager
from itertools import count

import pytest

from tests.made_up import write_tracker
from threadmill.session import build_session
from threadmill.sources.filesystem import Journal
from threadmill.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.brute_force", "tests.compare")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        # Jobs must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the medium-sized sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    """Return the path to the largest sample dataset, for models that need more training data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def warehouse(spark, out_dir):
    return Warehouse(spark, out_dir)


@pytest.fixture
def tracker(spark, tmp_path):
    """Provide a factory that writes tables to a new data directory and returns its path."""
    dir_ids = count()
    return lambda **tables: write_tracker(tmp_path / f"data{next(dir_ids)}", **tables)


@pytest.fixture
def settings(spark):
    """Provide a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(values: dict[str, str]) -> None:
        for name, value in values.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(settings):
    """Disable automatic broadcast joins and shuffle partition coalescing to mimic large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stop_at(monkeypatch):
    """Provide a context manager that injects a journal commit failure and expects it to be raised.

    The first `after` commits succeed. The next one fails after the data is written but before its
    journal entry is, or just after the entry is written if `keep_note` is set.
    """

    @contextmanager
    def inject_commit_failure(journal: str, after: int = 0, keep_note: bool = False):
        original_add = Journal.add
        commit_counter = count()

        def add_or_fail(self, note):
            should_fail = self.path.endswith(journal) and next(commit_counter) >= after
            if keep_note or not should_fail:
                original_add(self, note)
            if should_fail:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Journal, "add", add_or_fail)
            yield

    return inject_commit_failure
