"""Build the issue, comment and user tables from saved files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.ingest import documents
from threadmill.ingest.payloads import parse_payloads, split_error_payloads
from threadmill.models.chat import ChatModel
from threadmill.models.settings import default_title_model
from threadmill.records import build_user_records
from threadmill.schemas import COMMENT_REACTIONS, ISSUE_KEY, ISSUE_REACTIONS
from threadmill.session import run_in_parallel
from threadmill.sources.table import WriteResult
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse
from threadmill.text.titles import with_title_subject

# Columns used by downstream stages. The stored tables contain every declared field.
CORE_COLUMNS = {
    "issue": (
        "repo",
        "number",
        "issue_id",
        "title",
        "issue_text",
        "issue_user_login",
        "author_association",
        "label_names",
        "state",
        "locked",
        "comments_url",
        "n_comments",
        "issue_created_at",
        "issue_updated_at",
        *ISSUE_REACTIONS,
        "title_subject",
    ),
    "comment": (
        "comment_id",
        "repo",
        "number",
        "comment_text",
        "comment_user_login",
        "comment_created_at",
        "comment_updated_at",
        *COMMENT_REACTIONS,
    ),
    "user": (
        "login",
        "name",
        "email",
        "company",
        "name_company",
        "location",
        "location_lat",
        "location_lon",
        "followers",
    ),
}


class StageRowCounts(NamedTuple):
    """A stage's input DataFrame, write result and number of quarantined rows."""

    read: DataFrame
    written: WriteResult
    n_rejected: int = 0


def select_core_columns(df: DataFrame, entity: str) -> DataFrame:
    """Select the columns of the `issue`, `comment` or `user` table that downstream stages use."""
    return df.select(*CORE_COLUMNS[entity])


def distinct_authors(df: DataFrame, login: str) -> DataFrame:
    """Return the distinct (`repo`, `login`) of issues or comments, excluding deleted accounts."""
    return df.select("repo", F.col(login).alias("login")).dropna().distinct()


def write_issues(
    tracker: Tracker,
    warehouse: Warehouse,
    model: ChatModel,
    only: DataFrame | None = None,
) -> StageRowCounts:
    """Write `issues`, `posters` and `quarantine/issues` for the repos that have issue files.

    `only` lists the keys of the issues to keep; by default all are kept. Only the files that
    are kept are parsed in full.
    """
    files = tracker.read("issue_files")
    valid, rejected = split_error_payloads(documents.parse_issue_summaries(files))
    issues = documents.get_latest_issues(valid)
    if only is not None:
        issues = issues.join(only, ISSUE_KEY, "left_semi")
    enriched = with_title_subject(issues, model, warehouse.table("completions"))
    records = documents.expand_issue_summaries(enriched, "title_subject")
    posters = distinct_authors(issues, "issue_user_login")
    write_result, _, quarantine_result = run_in_parallel(
        lambda: warehouse.table("issues").write_repos(records, repos=files),
        lambda: warehouse.table("posters").write_repos(posters, repos=files),
        lambda: warehouse.table("quarantine/issues").write_repos(rejected, repos=files),
    )
    return StageRowCounts(files, write_result, quarantine_result.n_rows)


def write_comments(tracker: Tracker, warehouse: Warehouse) -> StageRowCounts:
    """Write `comments`, `commenters` and `quarantine/comments` for the repos that have threads.

    Every saved thread counts, not only the newest, because long threads are often cut short.
    """
    files = tracker.read("comment_files")
    parsed = documents.parse_comments(parse_payloads(files, "comment"))
    valid, rejected = split_error_payloads(parsed)
    comments = documents.get_latest_comments(valid)
    commenters = distinct_authors(comments, "comment_user_login")
    write_result, _, quarantine_result = run_in_parallel(
        lambda: warehouse.table("comments").write_repos(comments, repos=files),
        lambda: warehouse.table("commenters").write_repos(commenters, repos=files),
        lambda: warehouse.table("quarantine/comments").write_repos(
            rejected, repos=files
        ),
    )
    return StageRowCounts(files, write_result, quarantine_result.n_rows)


def write_users(tracker: Tracker, warehouse: Warehouse) -> StageRowCounts:
    """Write `users` and `quarantine/profiles`."""
    files = tracker.read("profile_files")
    valid, rejected = split_error_payloads(documents.parse_profiles(files))
    users = build_user_records(
        documents.get_latest_profiles(valid), tracker.read("gazetteer")
    )
    write_result, quarantine_result = run_in_parallel(
        lambda: warehouse.table("users").write(users),
        lambda: warehouse.table("quarantine/profiles").write(rejected),
    )
    return StageRowCounts(files, write_result, quarantine_result.n_rows)


def build_issues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: ChatModel | None = None,
) -> DataFrame:
    """Build the flat, typed issue table, with label names and a model-generated title subject."""
    model = model or default_title_model(spark)
    stage = write_issues(Tracker(spark, data_dir), Warehouse(spark, out_dir), model)
    return select_core_columns(stage.written.read(), "issue")


def build_comments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the flat, typed comment table, with each comment's issue number."""
    stage = write_comments(Tracker(spark, data_dir), Warehouse(spark, out_dir))
    return select_core_columns(stage.written.read(), "comment")


def build_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the user table, with a display label and coordinates for each login."""
    stage = write_users(Tracker(spark, data_dir), Warehouse(spark, out_dir))
    return select_core_columns(stage.written.read(), "user")
