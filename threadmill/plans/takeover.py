"""Migration of legacy data (flat JSON folders or CSV exports) into the wide table.

Both layouts have one directory per owner containing that owner's repo files, with user profiles
stored per repo. Pass either the parent of the owner directories, or a single owner's directory
together with `owner`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.exports.legacy import import_legacy_export
from threadmill.functions.people import BOTS
from threadmill.ingest import documents
from threadmill.ingest.payloads import parse_payloads, split_error_payloads
from threadmill.operators.ranking import get_latest_records
from threadmill.operators.shaping import union_by_name
from threadmill.plans.wide import (
    COMMENT_COLUMNS,
    ISSUE_COLUMNS,
    PROFILE_COLUMNS,
    join_wide,
    wide_table,
)
from threadmill.records import build_user_records
from threadmill.session import run_in_parallel
from threadmill.sources.folders import extract_repo_from_path, scan_flat_files
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse

# File name suffixes of the three CSV exports, each appended to the repo name.
EXPORT_SUFFIXES = {
    "issue": "_issue_details.csv",
    "comment": "_comment_details.csv",
    "user": "_user_details.csv",
}

_PROFILE_DERIVED_COLUMNS = {
    f"{entity}_user_{name}"
    for entity in ("issue", "comment")
    for name in PROFILE_COLUMNS
}
# Columns to read from each export. The first column in each list is required in every row.
EXPORT_COLUMNS = {
    "issue": [name for name in ISSUE_COLUMNS if name not in _PROFILE_DERIVED_COLUMNS],
    "comment": [
        "number",
        "id",
        *(name for name in COMMENT_COLUMNS if name not in _PROFILE_DERIVED_COLUMNS),
    ],
    "user": ["user_login", *PROFILE_COLUMNS],
}


def _publish(warehouse: Warehouse, wide: DataFrame, repos: DataFrame) -> DataFrame:
    table = wide_table(warehouse)
    table.write_repos(wide, repos)
    return table.read()


def take_over_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    owner: str | None = None,
    gazetteer_dir: str | None = None,
    bots: Sequence[str] = BOTS,
) -> DataFrame:
    """Publish the wide table from the `NAME_issues`, `NAME_comments` and `NAME_users` folders.

    Records are deduplicated by key, keeping the one whose file name sorts last. Invalid and empty
    files go to `quarantine/folders`. Existing repos missing from the input are left unchanged. To
    populate coordinates, set `gazetteer_dir` to a data directory that contains a gazetteer.
    """
    warehouse = Warehouse(spark, out_dir)
    scan = partial(scan_flat_files, spark, data_dir, owner=owner)
    parsed = [
        documents.parse_issues(scan("issue_files")),
        documents.parse_comments(parse_payloads(scan("comment_files"), "comment")),
        documents.parse_profiles(scan("profile_files")),
    ]
    with_source = (df.withColumn("source_file", F.col("file_name")) for df in parsed)
    valid, rejected = zip(
        *run_in_parallel(*(partial(split_error_payloads, df) for df in with_source))
    )
    repos = union_by_name(df.select("repo") for df in (*valid, *rejected))
    warehouse.table("quarantine/folders").replace_repos(union_by_name(rejected), repos)

    issues = get_latest_records(valid[0], ["repo", "number"], ["source_file"])
    comments = get_latest_records(
        valid[1], ["repo", "comment_id"], ["source_file", "position"]
    )
    gazetteer = (
        Tracker(spark, gazetteer_dir).read("gazetteer") if gazetteer_dir else None
    )
    users = build_user_records(
        get_latest_records(valid[2], ["repo", "login"], ["source_file"]), gazetteer
    )
    return _publish(warehouse, join_wide(issues, comments, users, bots), repos)


def take_over_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    owner: str | None = None,
    bots: Sequence[str] = BOTS,
) -> DataFrame:
    """Publish the wide table of the exports `NAME_issue_details.csv` and its two companions.

    Display labels and coordinates are taken as exported. Rows without a readable number or login
    go to `quarantine/issue_exports` and so on. Repos that the folder lacks stay in the table.
    """
    warehouse = Warehouse(spark, out_dir)

    def read_export(kind: str) -> DataFrame:
        suffix = EXPORT_SUFFIXES[kind]
        columns = EXPORT_COLUMNS[kind]
        pattern = f"{data_dir}/{'' if owner else '*/'}*{suffix}"
        quarantine = warehouse.table(f"quarantine/{kind}_exports")
        repo = extract_repo_from_path(suffix, 1, owner)
        return import_legacy_export(
            spark, pattern, quarantine, columns, columns[0], repo
        )

    issues, comments, users = run_in_parallel(
        *(partial(read_export, kind) for kind in EXPORT_SUFFIXES)
    )
    users = users.withColumnRenamed("user_login", "login")
    wide = join_wide(
        issues, comments.withColumnRenamed("id", "comment_id"), users, bots
    )
    return _publish(
        warehouse, wide, issues.select("repo").union(comments.select("repo"))
    )
