"""Tests for stream recovery after mid-batch failures and for incrementally arriving input."""

import json
import os
import time
from pathlib import Path

import pytest

from tests.compare import assert_matches_definition, collect_sorted_rows
from tests.made_up import (
    RATE_LIMITED,
    REPO,
    EdgeCaseTracker,
    comment,
    append_to_tables,
    issue,
    issue_json,
    write_tracker,
)
from threadmill.streaming import alerts, comments, crawl


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_tracker(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseTracker(seed=3).tables()
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (crawl.stream_issue_ingest, "issues/journal"),
        (crawl.stream_fetch_error_windows, "windows/journal"),
        (crawl.stream_profile_queue, "queue/journal"),
        (comments.stream_wide_table, "issue_with_comments/journal"),
        (comments.stream_thread_totals, "comments/journal"),
        (comments.stream_quick_replies, "matches/journal"),
        (comments.stream_discussion_bursts, "sessions/journal"),
        (alerts.stream_search_alerts, "alerts.notes"),
    ],
)
def test_batch_replay_is_idempotent(spark, awkward_dir, out_dir, stop_at, job, table):
    stream_name = job.__name__.removeprefix("stream_")
    with stop_at(f"{stream_name}/{table}", after=1, keep_note=True):
        job(spark, awkward_dir, out_dir)
    assert_matches_definition(
        job(spark, awkward_dir, out_dir), awkward_dir, job.__name__
    )


def test_late_comment_merges_two_sessions_into_burst(spark, tmp_path, out_dir):
    def ingest_and_get_bursts(*new_comments):
        data_dir = append_to_tables(tmp_path, issue_comments=list(new_comments))
        return collect_sorted_rows(
            comments.stream_discussion_bursts(spark, data_dir, out_dir), "n_comments"
        )

    six_hours_later = comment(3, 1, created=0.25)
    assert (
        ingest_and_get_bursts(
            comment(1, 1, created=0), comment(2, 1, created=0), six_hours_later
        )
        == []
    )
    assert ingest_and_get_bursts(
        comment(4, 1, created=0.1), comment(1, 1, created=0, fetched=200)
    ) == [(4,)]


def test_thread_totals_update_when_comment_changes_issue(spark, tmp_path, out_dir):
    def ingest_and_get_totals(*new_comments):
        data_dir = append_to_tables(tmp_path, issue_comments=list(new_comments))
        totals = comments.stream_thread_totals(spark, data_dir, out_dir)
        return collect_sorted_rows(totals, "number", "reactions")

    assert ingest_and_get_totals(comment(1, 1, reactions={"total_count": 5})) == [
        (1, 5)
    ]
    assert ingest_and_get_totals(
        comment(1, 2, reactions={"total_count": 3}, fetched=200)
    ) == [(2, 3)]
    assert ingest_and_get_totals(comment(1, 3, fetched=150)) == [(2, 3)]


def test_reply_is_matched_to_late_arriving_issue(spark, tmp_path, out_dir):
    replies = [comment(1, 1, created=1), comment(2, 1, created=1.00001)]
    data_dir = append_to_tables(tmp_path, issues=[], issue_comments=replies)
    assert comments.stream_quick_replies(spark, data_dir, out_dir).isEmpty()
    append_to_tables(tmp_path, issues=[issue(1, created=0)])
    matches = comments.stream_quick_replies(spark, data_dir, out_dir)
    assert collect_sorted_rows(matches, "comment_id", "delay_seconds") == [(1, 86400)]


def test_new_json_files_are_processed_exactly_once(spark, tmp_path, out_dir):
    def ingest_profiles(**payloads):
        for table in ("issue_files", "comment_files", "profile_files"):
            (tmp_path / table / REPO).mkdir(parents=True, exist_ok=True)
        for login, payload in payloads.items():
            (
                tmp_path / f"profile_files/{REPO}/user_detail_{login}[bot].json"
            ).write_text(payload)
        windows = crawl.stream_fetch_error_windows(spark, str(tmp_path), out_dir)
        return tuple(windows.groupBy().sum("n_fetches", "n_bad").first())

    assert ingest_profiles(a='{"login": "a[bot]"}', b=RATE_LIMITED) == (2, 1)
    assert ingest_profiles(c=RATE_LIMITED) == (3, 2)


def test_stream_starts_with_empty_source_directory(spark, tmp_path, out_dir):
    (tmp_path / "issue_comments.parquet").mkdir()
    assert comments.stream_thread_totals(spark, str(tmp_path), out_dir).isEmpty()
    data_dir = append_to_tables(tmp_path, issue_comments=[comment(1, 1)])
    assert collect_sorted_rows(
        comments.stream_thread_totals(spark, data_dir, out_dir), "n_comments"
    ) == [(1,)]


def test_backdated_and_retried_files_are_ingested_once(spark, tmp_path, out_dir):
    issue_dir = tmp_path / "issue_files" / REPO
    issue_dir.mkdir(parents=True)

    def run_ingest() -> tuple[list, int]:
        issues = crawl.stream_issue_ingest(spark, str(tmp_path), out_dir)
        quarantine = spark.read.parquet(f"{out_dir}/streams/issue_ingest/quarantine")
        return collect_sorted_rows(issues, "number"), quarantine.count()

    (issue_dir / "issue_detail_00001.json").write_text(RATE_LIMITED)
    assert run_ingest() == ([], 1)
    for number in (1, 2):
        (issue_dir / f"issue_detail_{number:05d}.json").write_text(
            json.dumps(issue_json(number))
        )
    os.utime(issue_dir / "issue_detail_00002.json", (time.time() - 8 * 86400,) * 2)
    assert run_ingest() == run_ingest() == ([(1,), (2,)], 1)


def test_stream_picks_up_overwritten_single_file_table(spark, tmp_path, out_dir):
    for logins in (["ann"], ["ann", "cy"]):
        data_dir = write_tracker(tmp_path, issues=[issue(1, login) for login in logins])
        queue = crawl.stream_profile_queue(spark, data_dir, out_dir)
        assert collect_sorted_rows(queue, "login") == [(login,) for login in logins]


def test_single_row_batch_rewrites_one_bucket_per_table(spark, tmp_path, out_dir):
    def ingest_and_list_buckets(*new_comments) -> set[Path]:
        data_dir = append_to_tables(tmp_path, issue_comments=list(new_comments))
        comments.stream_thread_totals(spark, data_dir, out_dir)
        return set(Path(out_dir).rglob("bucket=*"))

    initial_buckets = ingest_and_list_buckets(
        *(comment(number, number) for number in range(60))
    )
    rewritten_buckets = (
        ingest_and_list_buckets(comment(5, 5, fetched=200)) - initial_buckets
    )
    assert sorted(path.parts[-3] for path in rewritten_buckets) == [
        "comments",
        "places",
        "totals",
    ]
