"""Tests for per-partition overhead in tables partitioned by repo. All rows are synthetic."""

from collections import Counter
from pathlib import Path
from threading import Event

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.made_up import comment, issue, made_unreadable, profile
from tests.test_plans import make_crawl_tables
from tests.test_takeover import write_files
from threadmill.ingest import entities
from threadmill.plans.refresh import refresh
from threadmill.plans.stages import ENTITY_STAGES, run_all_stages, run_stages
from threadmill.plans.takeover import take_over_exports
from threadmill.plans.wide import issue_with_comments
from threadmill.sources.table import Table
from threadmill.sources.tracker import Tracker

EDGE_CASE_REPOS = ["", "007", "a/b=%", "it's/{x} [y]", "ü/日本+", 'q"#*:?\\^\t', "${a}"]


def checksum_files(root: str) -> list[Path]:
    return list(Path(root).rglob("repo=*/*.crc"))


@pytest.fixture
def odd_rows(spark):
    return spark.range(1).select(
        F.explode(F.lit(EDGE_CASE_REPOS)).alias("repo"),
        F.expr("array(named_struct('name', 'x'), NULL)").alias("labels"),
        F.expr("timestamp_micros(-20000000000000001)").alias("at"),
        F.lit(None).cast("long").alias("n"),
    )


@pytest.fixture
def one_thread(tracker):
    profiles = [profile("ann"), profile("bob")]
    return tracker(
        issues=[issue(1)], issue_comments=[comment(1, 1)], user_profiles=profiles
    )


@pytest.fixture
def listings(monkeypatch):
    """Record the table name on every `Table.read` call, each of which lists its directories."""
    table_names, original_read = [], Table.read

    def read_spy(self):
        table_names.append(Path(self.path).name)
        return original_read(self)

    monkeypatch.setattr(Table, "read", read_spy)
    return table_names


def test_new_table_matches_native_spark_partitions_and_rows(spark, tmp_path, odd_rows):
    table_dir = tmp_path / "our 100%"
    native_dir = tmp_path / "sparks"
    stored_df = Table(spark, str(table_dir), partition_by=["repo"]).replace(odd_rows)
    odd_rows.write.partitionBy("repo").parquet(str(native_dir))
    expected_partitions = sorted(path.name for path in native_dir.glob("repo=*"))
    assert (
        sorted(path.parent.name for path in table_dir.glob("repo=*/*"))
        == expected_partitions
    )
    assert (
        stored_df.count()
        == stored_df.intersect(odd_rows).count()
        == len(EDGE_CASE_REPOS)
    )


def test_skewed_repo_is_split_across_tasks_and_batches(spark, out_dir, settings):
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.execution.arrow.maxBytesPerBatch": "4096",
        }
    )
    df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "IF(id % 999 = 0, 'few', 'many') AS repo"
    )
    stored_df = Table(spark, out_dir, partition_by=["repo"]).replace(df)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(df)
    assert len(list(Path(out_dir).glob("repo=many/*.parquet"))) > 1


def test_failed_initial_write_leaves_no_table_directory(spark, out_dir, odd_rows):
    table = Table(spark, out_dir, partition_by=["repo"])
    with pytest.raises(Exception, match="stopped"):
        table.replace(odd_rows.withColumn("n", F.raise_error("stopped").cast("long")))
    assert [path.name for path in Path(out_dir).parent.iterdir()] == ["out.notes"]
    assert table.replace(odd_rows).count() == len(EDGE_CASE_REPOS)


def test_partitions_with_special_names_are_read_and_cleared_in_isolation(
    spark, out_dir, odd_rows
):
    table = Table(spark, out_dir)
    selected_df = odd_rows.filter("repo != '007'")
    table.write_repos(odd_rows, odd_rows)
    untouched_files = list(Path(out_dir).glob("repo=007/*"))
    with made_unreadable(untouched_files):
        assert collect_sorted_rows(
            table.read_repos(selected_df), "repo", "n"
        ) == collect_sorted_rows(selected_df, "repo", "n")
        table.write_repos(odd_rows.limit(0), selected_df)
    assert list(Path(out_dir).glob("repo=*/*")) == untouched_files


def test_refresh_writes_one_file_per_repo(spark, tracker, one_thread, warehouse):
    updated_dir = tracker(
        issues=[issue(1)],
        issue_comments=[comment(1, 1, "ann")],
        user_profiles=[profile("ann")],
    )
    for data_dir in (one_thread, updated_dir):
        assert collect_sorted_rows(
            refresh(Tracker(spark, data_dir), warehouse), "rewritten"
        ) == [(True,)]
        assert not checksum_files(warehouse.root)


def test_build_lists_wide_table_once(spark, one_thread, out_dir, listings):
    for n_builds in (1, 2):
        assert issue_with_comments(spark, one_thread, out_dir).count() == 1
        assert listings.count("issue_with_comments") == n_builds
        assert not checksum_files(out_dir)


def test_export_migration_lists_wide_table_once(spark, tmp_path, out_dir, listings):
    exports = {
        "a/b_issue_details.csv": ",number,issue_user.login\n0,1,ann\n",
        "a/b_comment_details.csv": ",id,number,comment_user.login\n0,5,1,ann\n",
        "a/b_user_details.csv": ",user.login\n0,ann\n",
    }
    wide_df = take_over_exports(
        spark, write_files(tmp_path / "exports", exports), out_dir
    )
    assert collect_sorted_rows(wide_df, "repo", "comment_id") == [("a/b", 5)]
    assert listings.count("issue_with_comments") == 1
    assert not checksum_files(out_dir)


def test_each_stage_writes_one_file_per_repo_and_table(spark, tracker, out_dir):
    assert (
        run_all_stages(spark, tracker(**make_crawl_tables("text")), out_dir).count()
        == 3
    )
    assert {
        len(list(repo_dir.iterdir())) for repo_dir in Path(out_dir).rglob("repo=*")
    } == {1}


def test_stages_list_each_table_once_and_count_without_relisting(
    spark, tracker, out_dir, listings
):
    data_dir = tracker(**make_crawl_tables("text"))
    listed_once = [
        "completions",
        "comments",
        "posters",
        "commenters",
        "users",
        "issue_with_comments",
    ]
    reports = run_stages(spark, data_dir, out_dir, bots=["bob"])
    # `issues` and `landed/issues` share a basename, so it is counted twice.
    assert Counter(listings) == {"issues": 2, **dict.fromkeys(listed_once, 1)}
    assert {
        report.stage: (report.n_read, report.n_written, report.n_rejected)
        for report in reports
    } == {
        "land_issues": (3, 4, 2),
        "issues": (3, 2, 1),
        "land_threads": (3, 2, 0),
        "comments": (3, 3, 0),
        "land_profiles": (2, 2, 0),
        "users": (2, 2, 0),
        "wide": (3, 1, 2),
        "summary": (1, 1, 0),
        "text_index": (1, 1, 0),
    }


def test_write_reports_row_count(spark, out_dir, odd_rows):
    table = Table(spark, out_dir)
    single_repo_df = odd_rows.filter("repo = '007'")
    assert table.write_repos(odd_rows, odd_rows).n_rows == len(EDGE_CASE_REPOS)
    assert (
        table.write_repos(single_repo_df.union(single_repo_df), single_repo_df).n_rows
        == 2
    )
    assert table.write_repos(single_repo_df.filter("n > 0"), single_repo_df).n_rows == 0
    assert table.write(single_repo_df).n_rows == 1


def test_stage_waits_only_for_its_dependencies(spark, tracker, out_dir, monkeypatch):
    issues_started = Event()
    write_issues = entities.write_issues
    write_comments = entities.write_comments

    def signal_and_write_issues(*args, **kwargs):
        issues_started.set()
        return write_issues(*args, **kwargs)

    def wait_and_write_comments(*args):
        assert issues_started.wait(timeout=300)
        return write_comments(*args)

    monkeypatch.setattr(entities, "write_issues", signal_and_write_issues)
    monkeypatch.setattr(entities, "write_comments", wait_and_write_comments)
    reports = run_stages(
        spark, tracker(**make_crawl_tables("text")), out_dir, ENTITY_STAGES
    )
    assert tuple(report.stage for report in reports) == ENTITY_STAGES
