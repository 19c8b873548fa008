"""CSV round-trip tests. Malformed strings are synthetic and exercise quoting and escaping."""

import csv
import random
from pathlib import Path

import pandas as pd
import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import at, issue_json, make_response
from threadmill.exports.csv_tables import export_indexed_comments
from threadmill.exports.details import export_issue_details
from threadmill.exports.legacy import import_legacy_export
from threadmill.operators.shaping import create_local_dataframe
from threadmill.sources.csv_files import scan_csv, write_csv, write_csv_per_repo


def test_csv_round_trips_arbitrary_text_and_overwrites_previous_export(
    spark, warehouse
):
    rng = random.Random(1)
    texts = [None, "", "NA", "None", "null", "007", "x" * 200_000]
    special_chars = '\r\n",\\ \t#\x00é🎉'
    texts += [
        "".join(rng.choices(special_chars, k=rng.randint(1, 5))) for _ in range(3000)
    ]
    df = create_local_dataframe(
        spark,
        "first string, names array<string>, time timestamp, last string",
        first=texts,
        names=[[text, None] for text in texts],
        time=[at(1.234567e-3)] * len(texts),
        last=texts[::-1],
    )
    write_csv(df.limit(5), warehouse, "texts")
    assert_same_rows(scan_csv(spark, write_csv(df, warehouse, "texts"), df.schema), df)


def test_files_sorted_by_name_preserve_row_index_order(
    spark, data_dir, warehouse, like_a_cluster
):
    n_rows = export_indexed_comments(spark, data_dir, warehouse.root).count()
    files = sorted(Path(warehouse.path("csv/comments")).glob("*.csv"))
    indexes = []
    for path in files:
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header[0] == "row_index"
        indexes += [int(record[0]) for record in records]
    assert len(files) > 1
    assert indexes == list(range(n_rows))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_imports_legacy_pandas_export(spark, tmp_path, warehouse, line_end):
    label_names = ["won't do", 'a, "b"']
    records = [
        (
            "a/b",
            " 7 ",
            "NA",
            ' two\r\n"lines" \\ ',
            None,
            label_names,
            "2023-01-01T00:00:00Z",
            3,
        ),
        ("a/b", "8", "", None, "ann", [], None, None),
        ("a/b", "n9", "No number", None, "ann", [], None, None),
    ]
    headers = [
        "repo",
        "number",
        "title",
        "issue_text",
        "issue_user.login",
        "label_names",
    ]
    headers += ["issue_created_at", "issue_reactions.+1"]
    pd.DataFrame(records, columns=headers).to_csv(
        tmp_path / "old.csv", lineterminator=line_end
    )
    quarantine = warehouse.table("quarantine")
    imported_df = import_legacy_export(spark, str(tmp_path / "old.csv"), quarantine)
    assert [
        tuple(row.values())
        for row in imported_df.orderBy("number").toArrow().to_pylist()
    ] == [
        ("a/b", 7, "NA", ' two\r\n"lines" \\ ', None, label_names, at(0), 3),
        ("a/b", 8, None, None, "ann", [], None, None),
    ]
    assert collect_sorted_rows(quarantine.read(), "number", "reason") == [
        ("n9", "bad_number")
    ]


def test_legacy_user_export_is_keyed_by_login(spark, tmp_path, warehouse):
    (tmp_path / "old.csv").write_text(
        ",user.login,followers,location_lat\n0,007,3.0,-1.5\n1,,4,\n"
    )
    quarantine = warehouse.table("quarantine")
    users_df = import_legacy_export(
        spark, str(tmp_path / "old.csv"), quarantine, key="user_login"
    )
    assert collect_sorted_rows(users_df, "user_login", "followers", "location_lat") == [
        ("007", 3, -1.5)
    ]
    assert collect_sorted_rows(quarantine.read(), "row_index", "reason") == [
        ("1", "bad_user_login")
    ]


def read_csv_files(folder: str) -> list[list[dict]]:
    """Return the records of each part file under `folder` in path order, using csv.DictReader."""
    records_by_file = []
    for path in sorted(Path(folder).rglob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            records_by_file.append(list(csv.DictReader(file)))
    return records_by_file


def test_full_export_includes_unknown_fields_and_overwrites_previous(
    spark, tracker, warehouse
):
    extra = {
        "Title": "other",
        "repo": "x",
        "a": {"b": {'c,"': [1, {"d": None}]}, "e": {}},
        "f": None,
    }
    for repo in ("gone/soon", "a/b"):
        files = [
            make_response(
                "any.json", issue_json(7, body="", comments="?", **extra), repo
            )
        ]
        (row,) = export_issue_details(
            spark, tracker(issue_files=files), warehouse.root
        ).collect()
    ((record,),) = read_csv_files(warehouse.path("csv/issue_details"))
    expected = {
        "": "0",
        "title": "Issue 7",
        "Title": "other",
        'a.b.c,"': '[1,{"d":null}]',
    }
    expected |= {
        "repo": "x",
        "issue_user.login": "ann",
        "label_names": "[]",
        "n_comments": "",
    }
    assert record.items() >= expected.items() and row.repo == "a/b"
    populated_headers = {header for header, cell in record.items() if header and cell}
    assert row.filled_headers == sorted({*populated_headers, "issue_text"})


def test_large_repo_export_is_split_into_ordered_files(spark, out_dir, like_a_cluster):
    df = spark.range(50).selectExpr(
        "IF(id < 47, 'a/a', 'a/b') AS repo", "id % 47 AS row_index"
    )
    assert collect_sorted_rows(
        write_csv_per_repo(df, ["n"], out_dir, 4), *df.columns
    ) == collect_sorted_rows(df)
    files = read_csv_files(out_dir)
    assert [int(record["n"]) for records in files for record in records] == [
        *range(47),
        0,
        1,
        2,
    ]
    assert len(files) == 13
