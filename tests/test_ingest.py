"""Tests for the side outputs of ingest jobs. All payloads, valid or malformed, are synthetic."""

import json

import pytest

from tests.compare import collect_sorted_rows
from tests.made_up import (
    RATE_LIMITED,
    REPO,
    comment,
    comment_json,
    issue,
    issue_json,
    page,
    make_response,
    write_tracker,
)
from threadmill.ingest import entities, landing, listings, merges, payloads
from threadmill.ingest.documents import (
    expand_issue_summaries,
    parse_issue_summaries,
    parse_issues,
)
from threadmill.sources.table import JSON_LINES
from threadmill.sources.tracker import Tracker


def test_raw_file_directories_are_read_like_tables(spark, tmp_path):
    files = {
        f"profile_files/{REPO}/user_detail_helper[bot].json": {"login": "helper[bot]"},
        f"profile_files/{REPO}/user_detail_ann.json": {"login": "ann", "name": "Änn"},
        "issue_files/acme/.config/issue_detail_00001.json": issue_json(
            1, body="a\r\nb"
        ),
        f"comment_files/{REPO}/issue_comment_00001.json": [
            comment_json(5, 1),
            comment_json(6, 1),
        ],
        f"comment_files/{REPO}/issue_comment_00002.json": [],
        f"listing_pages/{REPO}/crawl_7/page_1.json": [issue_json(1)],
        f"listing_pages/{REPO}/crawl_7/page_2.json": json.loads(RATE_LIMITED),
        f"listing_pages/{REPO}/crawl_7/page_3.json": [issue_json(2)],
    }
    data_dir = write_tracker(tmp_path)
    for name, document in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(
            json.dumps(document, indent=4, ensure_ascii=False), "utf-8"
        )

    users_df = entities.build_users(spark, data_dir)
    assert collect_sorted_rows(users_df, "login", "name") == [
        ("ann", "Änn"),
        ("helper[bot]", None),
    ]
    issues_df = entities.build_issues(spark, data_dir)
    assert collect_sorted_rows(issues_df, "repo", "issue_text") == [
        ("acme/.config", "a\r\nb")
    ]
    assert collect_sorted_rows(
        entities.build_comments(spark, data_dir), "comment_id"
    ) == [(5,), (6,)]
    assert collect_sorted_rows(listings.listing_cutoff_report(spark, data_dir)) == [
        (REPO, 7, 2, "failed", 1, 1, False)
    ]


def test_every_file_is_valid_or_quarantined_with_its_payload(spark, tracker, warehouse):
    valid_payload = json.dumps(issue_json(1, message="Too many requests"))
    reasons = {
        valid_payload: None,
        RATE_LIMITED: "error_body",
        valid_payload[:40]: "malformed",
        valid_payload * 2: "malformed",
        f"[{valid_payload}]": "wrong_shape",
        '{"number": "1"}': "wrong_shape",
        '{"number":4},"x":2': "malformed",
        '{"number":4},"complete":true}': "malformed",
        '{"number":4}]': "malformed",
        " \n": "empty",
    }
    data_dir = tracker(
        issue_files=[
            make_response("issue_detail_00001.json", payload) for payload in reasons
        ]
    )
    payloads.quarantine_payloads(spark, data_dir, warehouse.root)
    checked_df = warehouse.table("checked_payloads").read()
    assert dict(collect_sorted_rows(checked_df, "payload", "reason")) == reasons
    assert collect_sorted_rows(checked_df.filter("verdict = 'good'"), "payload") == [
        (valid_payload,)
    ]


def test_landing_upserts_only_valid_documents(spark, tracker, warehouse):
    def land_issues(fetched, documents):
        files = [
            make_response(f"issue_detail_{number:05d}.json", document, fetched=fetched)
            for number, document in enumerate(documents, 1)
        ]
        listing = page(1, [issue_json(number) for number in (1, 2, 3)])
        data_dir = tracker(listing_pages=[listing], issue_files=files)
        landing.land_issue_details(spark, data_dir, warehouse.root)

    land_issues(500, [issue_json(1), issue_json(2), issue_json(3)])
    land_issues(501, [issue_json(1, title="Edited"), RATE_LIMITED])
    raw_table = warehouse.keyed_table("raw/issues", ["repo", "file_name"], JSON_LINES)
    rows = collect_sorted_rows(raw_table.read(), "file_name", "payload")
    assert [json.loads(payload)["title"] for _, payload in rows] == [
        "Edited",
        "Issue 2",
        "Issue 3",
    ]
    refetch_df = warehouse.table("refetch/issues").read()
    assert collect_sorted_rows(refetch_df, "number", "status") == [
        (2, "error"),
        (3, "missing"),
    ]


def test_rebuilding_issues_overwrites_all_outputs(spark, tracker, warehouse):
    first_batch = [
        make_response("a_1.json", issue_json(1, "ann")),
        make_response("a_2.json", RATE_LIMITED),
    ]
    second_batch = [
        make_response("a_3.json", issue_json(3, "bob", milestone={"title": "v2"}))
    ]
    entities.build_issues(spark, tracker(issue_files=first_batch), warehouse.root)
    assert collect_sorted_rows(
        warehouse.table("quarantine/issues").read(), "payload"
    ) == [(RATE_LIMITED,)]
    entities.build_issues(spark, tracker(issue_files=second_batch), warehouse.root)
    assert collect_sorted_rows(
        warehouse.table("issues").read(), "number", "milestone_title"
    ) == [(3, "v2")]
    assert collect_sorted_rows(warehouse.table("posters").read()) == [(REPO, "bob")]
    assert warehouse.table("quarantine/issues").read().count() == 0


def test_invalid_comments_are_quarantined_without_dropping_thread(
    spark, tracker, warehouse
):
    thread = [
        5,
        comment_json(None, 1),
        comment_json(7, "n1"),
        comment_json(8, 1, reactions="?"),
    ]
    files = [make_response("a_1.json", thread), make_response("a_2.json", "[{")]
    comments_df = entities.build_comments(
        spark, tracker(comment_files=files), warehouse.root
    )
    assert collect_sorted_rows(comments_df, "comment_id", "comment_text") == [
        (8, "Comment 8")
    ]
    rejected_df = warehouse.table("quarantine/comments").read()
    assert collect_sorted_rows(
        rejected_df.dropna(subset=["payload"]), "position", "reason"
    ) == [
        (None, "malformed"),
        (0, "no_id"),
        (1, "no_id"),
        (2, "bad_url"),
    ]
    assert collect_sorted_rows(warehouse.table("commenters").read()) == [(REPO, "bob")]


def test_incomplete_failed_and_missing_threads_are_queued_for_refetch(
    spark, tracker, warehouse
):
    data_dir = tracker(
        issue_files=[
            make_response("any.json", issue_json(n, comments=2)) for n in (1, 2, 3, 4)
        ],
        comment_files=[
            make_response(
                "issue_comment_00001.json", [comment_json(1, 1), comment_json(2, 1)]
            ),
            make_response(
                "issue_comment_00002.json", [comment_json(3, 2), comment_json(3, 2)]
            ),
            make_response("issue_comment_00003.json", RATE_LIMITED),
        ],
    )
    landing.land_comment_threads(spark, data_dir, warehouse.root)
    refetch_df = warehouse.table("refetch/threads").read()
    assert collect_sorted_rows(refetch_df, "number", "status", "is_short") == [
        (2, "ok", True),
        (3, "error", False),
        (4, "missing", False),
    ]
    raw_df = warehouse.keyed_table(
        "raw/threads", ["repo", "file_name"], JSON_LINES
    ).read()
    assert [
        len(json.loads(payload))
        for (payload,) in collect_sorted_rows(raw_df, "payload")
    ] == [2, 2]


def test_valid_profiles_are_stored_and_invalid_profiles_quarantined(
    spark, tracker, warehouse
):
    logins = ["ann", "bob", "cy"]
    data_dir = tracker(
        issue_files=[
            make_response("any.json", issue_json(n, login))
            for n, login in enumerate(logins)
        ],
        profile_files=[
            make_response("user_detail_ann.json", {"login": "ann"}),
            make_response("user_detail_bob.json", RATE_LIMITED),
        ],
    )
    landing.land_user_profiles(spark, data_dir, warehouse.root)
    raw_df = warehouse.keyed_table("raw/profiles", ["file_name"], JSON_LINES).read()
    assert [
        json.loads(payload) for (payload,) in collect_sorted_rows(raw_df, "payload")
    ] == [{"login": "ann"}]
    refetch_df = warehouse.table("refetch/profiles").read()
    assert collect_sorted_rows(refetch_df, "login", "status") == [
        ("bob", "error"),
        ("cy", "missing"),
    ]
    entities.build_users(spark, data_dir, warehouse.root)
    rejected_df = warehouse.table("quarantine/profiles").read()
    assert collect_sorted_rows(rejected_df, "payload", "reason") == [
        (RATE_LIMITED, "error_body")
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark, tracker):
    labels = [{"name": "a"}, "b", {"name": "c", "id": "?"}, {"name": 4}]
    mistyped_issue = issue_json(1, login=["ann"], title={"a": 1}, body=7, labels=labels)
    data_dir = tracker(
        listing_pages=[page(1, [mistyped_issue])],
        issue_files=[
            make_response("any.json", mistyped_issue),
            make_response("any.json", issue_json(2, title='{"a":1}')),
        ],
        comment_files=[
            make_response("any.json", [comment_json(5, 1, login=True, body=[])])
        ],
        profile_files=[
            make_response("any.json", {"login": "ann", "name": 1.5, "company": "Acme"})
        ],
    )
    issues_df = entities.build_issues(spark, data_dir)
    assert collect_sorted_rows(
        issues_df, "title", "issue_text", "issue_user_login", "label_names", "state"
    ) == [
        (None, None, None, ["a", None, "c", None], "open"),
        ('{"a":1}', "Text of issue 2", "ann", [], "open"),
    ]
    comments_df = entities.build_comments(spark, data_dir)
    assert collect_sorted_rows(
        comments_df, "number", "comment_text", "comment_user_login"
    ) == [(1, None, None)]
    assert collect_sorted_rows(
        entities.build_users(spark, data_dir), "name", "company"
    ) == [(None, "Acme")]
    listings_df = listings.scan_issue_pages(spark, data_dir)
    assert collect_sorted_rows(listings_df, "title", "login", "state") == [
        (None, None, "open")
    ]


def test_empty_and_misnamed_files_are_quarantined(spark, tmp_path, warehouse):
    files = {
        "issue_files/a b/c%20d/issue_detail_00001.json": "",
        "profile_files/a b/c%20d/user_detail_helper[bot].json": "",
        "profile_files/a b/c%20d/user_detail_other[bot].json": '{"login": "other[bot]"}',
        "listing_pages/a b/c%20d/crawl_7/page_1.json": json.dumps([issue_json(1)]),
        "listing_pages/a b/c%20d/crawl_7/second.json": "[]",
    }
    data_dir = write_tracker(tmp_path)
    for name, payload in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(payload)
    rejected_df = payloads.quarantine_payloads(spark, data_dir)
    assert collect_sorted_rows(rejected_df, "repo", "file_name", "reason") == [
        ("a b/c%20d", "issue_detail_00001.json", "empty"),
        ("a b/c%20d", "user_detail_helper[bot].json", "empty"),
    ]
    landed_df = landing.land_issue_details(spark, data_dir, warehouse.root)
    assert collect_sorted_rows(landed_df, "status") == [("error",)]
    misnamed_df = warehouse.table("quarantine/listings").read()
    assert collect_sorted_rows(misnamed_df, "payload", "reason") == [("[]", "bad_name")]


def test_merge_quarantines_each_invalid_file_once(spark, tracker, warehouse):
    data_dir = tracker(issue_files=[make_response("any.json", RATE_LIMITED)])
    for _ in range(2):
        merges.merge_issue_crawl(spark, data_dir, warehouse.root)
    rejected_df = warehouse.keyed_table("quarantine/merged_issues", ["fetch_id"]).read()
    assert collect_sorted_rows(rejected_df, "payload", "reason") == [
        (RATE_LIMITED, "error_body")
    ]


@pytest.fixture
def second_crawl(tracker):
    return tracker(
        issues=[issue(1), issue(2, fetched=900)],
        issue_files=[
            make_response("any.json", issue_json(n, title="New")) for n in (1, 2, 3)
        ],
        issue_comments=[comment(1, 1), comment(2, 1), comment(3, 2)],
        comment_files=[
            make_response(
                "issue_comment_00001.json", [comment_json(1, 1), comment_json(4, 1)]
            ),
            make_response("issue_comment_00002.json", RATE_LIMITED),
        ],
    )


@pytest.mark.parametrize(
    ("job", "table", "key", "actions"),
    [
        (
            merges.merge_issue_crawl,
            "merged_issues",
            "number",
            "updated unchanged inserted",
        ),
        (
            merges.merge_comment_crawl,
            "merged_comments",
            "comment_id",
            "updated vanished unchanged inserted",
        ),
    ],
)
def test_crawl_merge_is_idempotent(
    spark, second_crawl, warehouse, job, table, key, actions
):
    merged_df = job(spark, second_crawl, warehouse.root)
    assert [
        action for _, action in collect_sorted_rows(merged_df, key, "action")
    ] == actions.split()
    stored_rows = collect_sorted_rows(warehouse.keyed_table(table, [key]).read())
    rerun_df = job(spark, second_crawl, warehouse.root)
    assert {row.action for row in rerun_df.collect()} <= {"unchanged", "vanished"}
    assert (
        collect_sorted_rows(warehouse.keyed_table(table, [key]).read()) == stored_rows
    )


def test_expanded_issue_summaries_match_full_parse(spark, tracker):
    documents = [
        issue_json(1, labels=[{"name": "bug"}, 7]),
        issue_json(2, login=5, title=["no text"], comments="many"),
        {"assignees": [1, {"login": "bob"}], **issue_json(3, login=None)},
        RATE_LIMITED,
    ]
    data_dir = tracker(
        issue_files=[make_response("issue_detail_00001.json", doc) for doc in documents]
    )
    files_df = Tracker(spark, data_dir).read("issue_files")
    summaries_df = payloads.filter_valid_rows(parse_issue_summaries(files_df))
    assert collect_sorted_rows(summaries_df, "number", "title", "issue_user_login") == [
        (1, "Issue 1", "ann"),
        (2, None, None),
        (3, "Issue 3", None),
    ]
    assert collect_sorted_rows(
        expand_issue_summaries(summaries_df)
    ) == collect_sorted_rows(payloads.filter_valid_rows(parse_issues(files_df)))


def test_invalid_thread_element_does_not_drop_other_comment_ids(spark, tracker):
    expected_ids = {
        '[{"id": 1}, null, {"id": "2"}, {"id": 3}]': [1, None, None, 3],
        '[{"id": 1}, 7, [{"id": 2}], null, {"id": 3}]': [1, None, None, None, 3],
        "[]": [],
        '[{"id": 1}],"more":[]': None,
        '[]},"fields":{"more":[]': None,
    }
    data_dir = tracker(
        comment_files=[
            make_response("issue_comment_00001.json", payload)
            for payload in expected_ids
        ]
    )
    threads_df = payloads.validate_threads(
        Tracker(spark, data_dir).read("comment_files")
    )
    assert dict(threads_df.select("payload", "comment_ids").collect()) == expected_ids
