"""Tests for migrating a legacy tool's output. All files, valid or malformed, are synthetic."""

import json
from pathlib import Path

from tests.compare import collect_sorted_rows
from tests.made_up import RATE_LIMITED, comment_json, issue_json
from threadmill.ingest.entities import build_comments
from threadmill.plans.takeover import take_over_exports, take_over_folders
from threadmill.plans.wide import WIDE_COLUMNS


def write_files(base_dir: Path, files: dict) -> str:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        text = content if isinstance(content, str) else json.dumps(content, indent=4)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def test_migrates_flat_directories_to_parquet_wide_table(spark, tmp_path, warehouse):
    bot_login = "helper[bot]"
    source_dir = write_files(
        tmp_path / "crawls" / "downloads",
        {
            "my_app_issues/issue_detail_00001.json": issue_json(1),
            "my_app_issues/issue_detail_00002.json": RATE_LIMITED,
            "my_app_issues/issue_detail_00003.json": "",
            "my_app_comments/issue_comment_00001.json": [
                comment_json(5, 1, bot_login, body="old")
            ],
            "my_app_comments/later.json": [
                comment_json(5, 1, bot_login),
                comment_json(6, 1, "bob"),
            ],
            "my_app_users/user_detail_ann.json": {"login": "ann"},
            f"my_app_users/user_detail_{bot_login}.json": {"login": bot_login},
            "other_users/user_detail_bob.json": {"login": "bob"},
        },
    )
    for _ in range(2):
        wide_df = take_over_folders(spark, source_dir, warehouse.root, owner="acme")
    assert wide_df.columns == list(WIDE_COLUMNS)
    parquet_df = spark.read.parquet(warehouse.path("issue_with_comments"))
    assert collect_sorted_rows(parquet_df, "repo", "comment_text") == [
        ("acme/my_app", "Comment 5")
    ]
    assert collect_sorted_rows(
        warehouse.table("quarantine/folders").read(), "file_name", "reason"
    ) == [
        ("issue_detail_00002.json", "error_body"),
        ("issue_detail_00003.json", "empty"),
    ]
    comments = build_comments(spark, str(tmp_path / "crawls"))
    assert collect_sorted_rows(comments, "repo", "comment_id") == [
        ("downloads/my_app", n) for n in (5, 6)
    ]


def test_detects_header_and_line_ending_per_export(spark, tmp_path, warehouse):
    source_dir = write_files(
        tmp_path / "exports",
        {
            "a/c++_issue_details.csv": ",number,issue_user.login,title\n0,1,ann,NA\n1,x,ann,Bad\n",
            "a/c++_comment_details.csv": ",id,number,comment_user.login\n0,5,1,ann\n",
            "a/c++_user_details.csv": ",user.login,followers\n0,ann,1.0\n",
            "b/c++_issue_details.csv": ',"x,y",issue_user.login,number,title\r\n'
            '0,,ann,1," two\r\nlines\r"\r\n',
            "b/c++_comment_details.csv": ",number,id,comment_user.login\r\n0,1,6,ann\r\n",
            "b/c++_user_details.csv": ",user.login,followers\r\n0,ann,3.0\r\n",
        },
    )
    wide_df = take_over_exports(spark, source_dir, warehouse.root)
    assert collect_sorted_rows(
        wide_df, "repo", "comment_id", "title", "comment_user_followers"
    ) == [
        ("a/c++", 5, "NA", 1),
        ("b/c++", 6, " two\r\nlines\r", 3),
    ]
    assert collect_sorted_rows(
        warehouse.table("quarantine/issue_exports").read(), "title"
    ) == [("Bad",)]
    reimported_df = take_over_exports(
        spark, f"{source_dir}/a", warehouse.root, owner="b"
    )
    assert collect_sorted_rows(reimported_df, "repo", "comment_id") == [
        ("a/c++", 5),
        ("b/c++", 5),
    ]
