from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.made_up import made_unreadable
from threadmill import scratch
from threadmill.operators.shaping import create_local_dataframe
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.table import JSON_LINES, PARQUET, Table


@pytest.fixture
def pairs(spark):
    def create_df(*rows):
        keys, versions = zip(*rows)
        return create_local_dataframe(
            spark, "key string, version long", key=keys, version=versions
        )

    return create_df


def test_table_does_not_exist_until_write_succeeds(spark, out_dir):
    table = Table(spark, out_dir)
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(1).select(F.raise_error("stopped").cast("int").alias("n"))
        )
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_does_not_overwrite_unmanaged_directory(spark, out_dir):
    spark.range(3).write.parquet(out_dir)
    with pytest.raises(FileExistsError):
        Table(spark, out_dir).replace(spark.range(1))
    assert spark.read.parquet(out_dir).count() == 3


def test_replace_repos_writes_plain_parquet_and_preserves_other_partitions(
    spark, out_dir, pairs
):
    def get_file_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns for path in Path(out_dir).rglob("*.parquet")
        }

    table = Table(spark, out_dir)
    repos = ["007", "a/b=%", "it's/{gone}", "left/alone"]
    initial_df = pairs(*((repo, 1) for repo in repos)).toDF("repo", "version")
    table.replace_repos(initial_df, initial_df)
    initial_mtimes = get_file_mtimes()
    updated_df = pairs(("007", 2), ("a/b=%", 2)).toDF("repo", "version")
    assert collect_sorted_rows(
        table.replace_repos(updated_df, initial_df.filter("repo < 'left'"))
    ) == collect_sorted_rows(updated_df)
    expected = [("007", 2), ("a/b=%", 2), ("left/alone", 1)]
    assert (
        collect_sorted_rows(spark.read.parquet(out_dir), "repo", "version") == expected
    )
    unchanged_files = initial_mtimes.items() & get_file_mtimes().items()
    assert [path.parent.name for path, _ in unchanged_files] == ["repo=left%2Falone"]

    failing_df = updated_df.withColumn("version", F.raise_error("stopped").cast("long"))
    with pytest.raises(Exception, match="stopped"):
        table.replace_repos(failing_df, initial_df)
    assert collect_sorted_rows(table.read()) == expected


def test_append_is_idempotent_per_batch_id(spark, out_dir, pairs):
    table = Table(spark, out_dir)
    for batch_id in (0, 1, 1):
        table.append(pairs(("a", batch_id)), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


def test_merge_interrupted_before_commit_leaves_table_unchanged(
    spark, out_dir, pairs, stop_at
):
    table = KeyedTable(spark, out_dir, ["key"])
    table.replace(pairs(("a", 1), ("b", 1)))
    with stop_at("journal"):
        table.upsert(pairs(("a", 2)), ["version"])
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1)]
    table.upsert(pairs(("b", 3)), ["version"])
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3)]


@pytest.mark.parametrize("file_format", [PARQUET, JSON_LINES], ids=["parquet", "json"])
def test_upserts_are_commutative_and_idempotent(spark, out_dir, pairs, file_format):
    batches = [
        pairs(("a", 1), ("b", 5), (None, 1)),
        pairs(("a", 2), ("a", 3), ("b", 4), (None, 2)),
    ]
    for i, ordered_batches in enumerate([batches, batches[::-1]]):
        table = KeyedTable(spark, f"{out_dir}/{i}", ["key"], file_format)
        for batch_df in ordered_batches:
            table.upsert(batch_df, ["version"])
        assert table.upsert(ordered_batches[0], ["version"]).count() == 0
        assert collect_sorted_rows(table.read()) == [(None, 2), ("a", 3), ("b", 5)]


def test_merge_is_idempotent_per_batch_id(spark, out_dir, pairs):
    table = KeyedTable(spark, out_dir, ["key"])
    for batch_id in (0, 1, 1):
        table.merge(pairs(("a", batch_id)), pairs(("b", 0)).select("key"), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


def test_single_row_upsert_reads_and_rewrites_only_its_bucket(spark, out_dir):
    table = KeyedTable(spark, out_dir, ["id"])
    table.replace(spark.range(800).withColumn("version", F.lit(1)))
    (target_file,) = table.read().filter("id = 7").select(F.input_file_name()).first()
    other_files = [
        path
        for path in Path(out_dir).rglob("*.parquet")
        if not target_file.endswith(str(path))
    ]
    with made_unreadable(other_files):
        table.upsert(spark.range(7, 8).withColumn("version", F.lit(2)), ["version"])
    assert len(other_files) == 7 and len(list(Path(out_dir).rglob("*.parquet"))) == 9
    assert tuple(table.read().agg(F.count("*"), F.sum("version")).first()) == (800, 801)


def test_read_snapshot_is_isolated_from_later_writes(spark, out_dir, pairs):
    table = KeyedTable(spark, out_dir, ["key"])
    table.replace(pairs(("a", 1), ("a", 2), ("b", None)))
    snapshot_df = table.read()
    assert table.delete("version = 1") == 1
    table.append(pairs(("a", 3)))
    assert collect_sorted_rows(table.read()) == [("a", 2), ("a", 3), ("b", None)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("a", 2), ("b", None)]


def test_rejects_rows_with_mismatched_schema(spark, out_dir, pairs):
    table = KeyedTable(spark, out_dir, ["key"])
    table.replace(pairs(("a", 1)))
    table.upsert(pairs(("a", 2)).select("version", "key"), ["version"])
    with pytest.raises(ValueError, match="holds"):
        table.append(pairs(("a", 1)).drop("version"))
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_workspace_cleans_up_only_its_own_intermediate_results(
    spark, out_dir, settings
):
    settings({scratch.CHECKPOINT_SETTING: out_dir})
    existing_df = scratch.materialize(spark.range(2))
    with scratch.Workspace(spark) as workspace:
        intermediate_df, n_odd = workspace.store_and_count(
            spark.range(5), F.col("id") % 2 == 1
        )
        result_df = workspace.keep(intermediate_df.union(existing_df))
    assert (n_odd, result_df.count(), existing_df.count()) == (2, 7, 2)
    assert not list(Path(out_dir).glob("*/workspace-*"))


def test_materialize_writes_to_configured_checkpoint_dir(spark, out_dir, settings):
    settings({scratch.CHECKPOINT_SETTING: out_dir})
    assert scratch.materialize(spark.range(3)).count() == 3
    assert list(Path(out_dir).rglob("*.parquet"))


def test_local_session_creates_checkpoint_dir_when_unset(spark, settings, monkeypatch):
    settings({scratch.CHECKPOINT_SETTING: ""})
    checkpoint_dirs = [None]
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    assert scratch.materialize(spark.range(3)).count() == 3
    assert scratch.scratch_path(spark, "step").startswith(checkpoint_dirs[1])


def test_cluster_session_requires_checkpoint_dir(spark, settings, monkeypatch):
    settings({scratch.CHECKPOINT_SETTING: ""})
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.materialize(spark.range(3))
