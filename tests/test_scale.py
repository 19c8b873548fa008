"""Tests for the physical plan properties that let jobs scale to large, skewed input."""

import re

import pytest
from pyspark.sql import functions as F

from threadmill import scratch
from threadmill.catalog import all_jobs
from threadmill.operators import communities
from threadmill.operators.joins import lookup_join
from threadmill.operators.ranking import get_latest_records
from threadmill.plans.wide import join_wide, join_wide_outer
from threadmill.records import build_user_records
from threadmill.sources.tracker import Tracker

JOBS = all_jobs()


def executed_plan(df, capsys) -> str:
    df.collect()
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def small_skew_threshold(settings, like_a_cluster):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def test_lookup_join_handles_skew_between_window_and_aggregate(
    spark, small_skew_threshold, capsys
):
    facts = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "hash(id) AS n"
    )
    lookup_df = get_latest_records(
        spark.range(10_000).selectExpr("id % 5000 AS key", "id"), ["key"], ["id"]
    )

    def get_aggregate_plan(joined_df):
        return executed_plan(joined_df.groupBy("key").sum("n", "id"), capsys)

    assert "skew=true" not in get_aggregate_plan(facts.join(lookup_df, "key"))
    assert "skew=true" in get_aggregate_plan(lookup_join(facts, lookup_df, ["key"]))


@pytest.mark.parametrize("join", [join_wide, join_wide_outer])
def test_wide_join_handles_skewed_issue_and_author_keys(
    spark, data_dir, small_skew_threshold, capsys, join
):
    tracker = Tracker(spark, data_dir)
    hot_issue = tracker.issues().join(
        tracker.profiles(), F.expr("login = issue_user_login")
    )
    hot_issue = hot_issue.filter(
        "issue_user_type = 'User' AND login != 'GPUtester'"
    ).first()

    def skew_column(column, hot_value, remainder):
        is_selected = F.pmod(F.hash("comment_id"), 3) == remainder
        return F.when(is_selected, hot_value).otherwise(F.col(column))

    comments = tracker.comments().withColumns(
        {
            "repo": skew_column("repo", hot_issue.repo, 0),
            "number": skew_column("number", hot_issue.number, 0),
            "comment_user_login": skew_column("comment_user_login", hot_issue.login, 1),
        }
    )
    plan = executed_plan(
        join(tracker.issues(), comments, build_user_records(tracker.profiles())), capsys
    )
    assert (
        len(re.findall(r"^\(\d+\) SortMergeJoin\(skew=true\)", plan, re.MULTILINE)) == 2
    )


def test_versions_are_partially_deduplicated_before_shuffle(spark, data_dir, capsys):
    plan = executed_plan(Tracker(spark, data_dir).comments(), capsys)
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    "name",
    [
        "repo_participants",
        "distinct_label_sets",
        "wide_table_losses",
        "first_response_times",
        "issue_company_reach",
        "company_at_comment_time",
        "stale_open_issues",
        "monthly_backlog",
        "geocode_free_text",
    ],
)
def test_reports_prune_body_column_and_run_in_jvm(
    spark, data_dir, like_a_cluster, capsys, name
):
    plan = executed_plan(JOBS[name](spark, data_dir), capsys)
    assert not re.search(r"ReadSchema: .*\bbody:", plan)
    assert not re.search("Python|Arrow|CartesianProduct|Broadcast", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [("query_vectors", "EqualTo(subject,history)")],
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, capsys, name, pushed):
    assert pushed in executed_plan(JOBS[name](spark, data_dir), capsys)


@pytest.mark.parametrize(
    ("name", "heavy"),
    [
        ("mention_edges", "comment_text"),
        ("issue_cross_references", "_text#"),
        ("search_vectors_filtered", "vector"),
        ("search_open_issues_with_context", "vector"),
        ("approx_search_vectors", "vector"),
        ("listing_cutoff_report", "payload"),
    ],
)
def test_large_columns_are_not_shuffled(spark, data_dir, capsys, name, heavy):
    plan = executed_plan(JOBS[name](spark, data_dir), capsys)
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\n(Input.*)", plan, re.MULTILINE)
    assert shuffle_inputs and not any(heavy in columns for columns in shuffle_inputs)


def count_column_shuffles(column: str, df, capsys) -> int:
    df.explain("formatted")
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\n(Input.*)", capsys.readouterr().out, re.MULTILINE
    )
    return sum(column in columns for columns in shuffle_inputs)


def test_community_detection_does_not_broadcast(spark, monkeypatch, capsys):
    edges = spark.range(4).selectExpr("id AS src", "id ^ 1 AS dst", "1L AS weight")
    initial_labels = spark.range(4).selectExpr("id AS node", "id DIV 2 AS community")
    write_and_read = scratch._write_and_read

    def explain_and_write(df, path):
        df.explain()
        return write_and_read(df, path)

    monkeypatch.setattr(scratch, "_write_and_read", explain_and_write)
    labels = dict(
        scratch.materialize(
            communities.find_communities(edges, initial_labels)
        ).collect()
    )
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    assert labels[0] == labels[1] != labels[2] == labels[3]
