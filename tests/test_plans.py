"""Tests for rebuilding, refreshing and resuming the wide table."""

from pathlib import Path

import pytest

from tests import brute_force
from tests.compare import assert_matches_definition, collect_sorted_rows
from tests.made_up import (
    RATE_LIMITED,
    REPO,
    comment,
    comment_json,
    issue,
    issue_json,
    made_unreadable,
    page,
    profile,
    make_response,
    write_tracker,
)
from threadmill.plans.refresh import refresh, refresh_wide_table
from threadmill.plans.stages import run_stages
from threadmill.plans.wide import issue_with_comments, wide_table
from threadmill.sources.tracker import Tracker


def test_rebuild_overwrites_only_selected_repos(spark, tracker, warehouse):
    repos = ["a/edited", "a/emptied", "a/left"]
    tables = {
        "issues": [issue(1, repo=repo) for repo in repos],
        "user_profiles": [profile("ann"), profile("bob")],
    }
    initial = [comment(n, 1, repo=repo, body="old") for n, repo in enumerate(repos)]
    updated = [
        comment(n, 1, repo=repo, body="new") for n, repo in enumerate(repos) if n != 1
    ]
    issue_with_comments(
        spark, tracker(**tables, issue_comments=initial), warehouse.root
    )
    issue_with_comments(
        spark, tracker(**tables, issue_comments=updated), warehouse.root, repos[:2]
    )
    parquet_df = spark.read.parquet(warehouse.path("issue_with_comments"))
    assert collect_sorted_rows(parquet_df, "repo", "comment_text") == [
        ("a/edited", "new"),
        ("a/left", "old"),
    ]
    assert len(parquet_df.inputFiles()) == 2


def test_refresh_rewrites_only_changed_repos_and_is_resumable(
    spark, tracker, warehouse, stop_at
):
    late_fetch_time = 515
    data_dir = tracker(
        issues=[
            issue(1, repo=f"a/{name}") for name in ("same", "profile", "gone", "new")
        ],
        issue_comments=[
            comment(1, 1, "ann", "a/same"),
            comment(2, 1, "bob", "a/profile"),
            comment(3, 1, "ann", "a/gone"),
            comment(3, 1, None, "a/gone", fetched=late_fetch_time),
            comment(4, 1, "ann", "a/new", fetched=late_fetch_time),
        ],
        user_profiles=[
            profile("ann"),
            profile("bob"),
            profile("bob", late_fetch_time, followers=1),
        ],
    )
    table = wide_table(warehouse)
    with stop_at("issue_with_comments_stamps.notes", after=1, keep_note=True):
        refresh_wide_table(spark, data_dir, warehouse.root)
    assert collect_sorted_rows(table.read(), "comment_id") == [(1,), (2,), (3,)]

    unchanged_files = list(Path(table.path).glob("repo=a%2Fsame/*.parquet"))
    with made_unreadable(unchanged_files):
        report = refresh_wide_table(spark, data_dir, warehouse.root)
    brute_force.refresh_wide_table(report.toArrow().to_pylist(), data_dir)
    assert collect_sorted_rows(report.filter("rewritten"), "repo") == [
        ("a/gone",),
        ("a/new",),
        ("a/profile",),
    ]
    assert_matches_definition(table.read(), data_dir, "issue_with_comments")
    assert list(Path(table.path).glob("repo=a%2Fsame/*.parquet")) == unchanged_files

    files = sorted(Path(table.path).rglob("*.parquet"))
    with made_unreadable(files):
        assert (
            refresh_wide_table(spark, data_dir, warehouse.root)
            .filter("rewritten")
            .isEmpty()
        )
    assert sorted(Path(table.path).rglob("*.parquet")) == files


def test_refresh_recovers_from_external_write_and_interruption(
    spark, tracker, warehouse, stop_at
):
    def write_input(body: str, *repos: str) -> str:
        return tracker(
            issues=[issue(1, repo=repo) for repo in repos],
            issue_comments=[
                comment(n, 1, "ann", repo, body=body) for n, repo in enumerate(repos)
            ],
            user_profiles=[profile("ann")],
        )

    data_dir = write_input("right", "a/b")
    refresh(Tracker(spark, data_dir), warehouse)
    issue_with_comments(spark, write_input("wrong", "a/b", "a/stray"), warehouse.root)
    with stop_at("issue_with_comments.notes"):
        refresh_wide_table(spark, data_dir, warehouse.root)
    refresh_wide_table(spark, data_dir, warehouse.root)
    assert collect_sorted_rows(
        wide_table(warehouse).read(), "repo", "comment_text"
    ) == [("a/b", "right")]


def make_crawl_tables(comment_text: str) -> dict[str, list[dict]]:
    repos = [REPO, "other/widgets"]
    return {
        "listing_pages": [
            page(1, [issue_json(1), issue_json(2)], repo) for repo in repos
        ],
        "issue_files": [
            *(
                make_response("issue_detail_00001.json", issue_json(1), repo)
                for repo in repos
            ),
            make_response("issue_detail_00002.json", RATE_LIMITED),
        ],
        "comment_files": [
            make_response(
                "issue_comment_00001.json",
                [comment_json(n, 1, login, body=comment_text)],
                repo,
            )
            for n, (repo, login) in enumerate(
                [(REPO, "ann"), (REPO, "bob"), (repos[1], "bob")]
            )
        ],
        "profile_files": [
            make_response(f"user_detail_{login}.json", {"login": login})
            for login in ("ann", "bob")
        ],
    }


def test_stage_reruns_after_same_size_file_edit(spark, tmp_path, warehouse):
    path = tmp_path / "profile_files" / REPO / "user_detail_ann.json"
    path.parent.mkdir(parents=True)
    data_dir = write_tracker(tmp_path)
    for followers in (1, 7):
        path.write_text(f'{{"login": "ann", "followers": {followers}}}')
        run_stages(spark, data_dir, warehouse.root, ["users"])
        assert collect_sorted_rows(warehouse.table("users").read(), "followers") == [
            (followers,)
        ]


def test_run_stages_rejects_unmet_dependencies_and_unknown_stages(
    spark, tracker, warehouse
):
    with pytest.raises(ValueError, match="finish first: issues, comments, users"):
        run_stages(spark, tracker(), warehouse.root, ["wide"])
    with pytest.raises(ValueError, match="unknown stages"):
        run_stages(spark, tracker(), warehouse.root, ["narrow"])
