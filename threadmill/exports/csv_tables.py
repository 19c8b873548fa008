"""CSV exports of the issue, comment and user tables and the login lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.ingest.entities import distinct_authors, select_core_columns
from threadmill.operators.ranking import with_group_index
from threadmill.records import build_user_records
from threadmill.schemas import ISSUE_KEY
from threadmill.sources.csv_files import scan_csv, write_csv
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse


def _csv_round_trip(df: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Write the DataFrame as CSV and read it back with the same schema."""
    return scan_csv(warehouse.spark, write_csv(df, warehouse, name), df.schema)


def issue_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the current issues as CSV and read them back, preserving text, arrays and nulls."""
    columns = (
        *ISSUE_KEY,
        "title",
        "issue_text",
        "issue_user_login",
        "label_names",
        "locked",
        "n_comments",
        "issue_created_at",
        "issue_reactions_total_count",
    )
    issues = Tracker(spark, data_dir).issues().select(*columns)
    return _csv_round_trip(issues, Warehouse(spark, out_dir), "csv/issues")


def export_indexed_comments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Export the comments ordered by thread, with global and per-repo row indexes.

    Reading the files in name order yields rows sorted by `row_index`. Comments with no issue
    number in their URL cannot be ordered by thread and are dropped. `also` lists additional
    columns to export, such as `comment_text`.
    """
    detail_columns = (*ISSUE_KEY, "comment_user_login", "comment_created_at", *also)
    comments = Tracker(spark, data_dir).comments().dropna(subset=["number"])
    indexed_df = with_group_index(
        comments.select("comment_id", *detail_columns),
        ["repo"],
        ["number", "comment_created_at", "comment_id"],
        "repo_index",
    )
    sorted_df = indexed_df.select(
        "row_index", "repo_index", "comment_id", *detail_columns
    ).orderBy("row_index")
    exported_df = _csv_round_trip(sorted_df, Warehouse(spark, out_dir), "csv/comments")
    return exported_df.select("comment_id", "row_index", "repo_index", *detail_columns)


def export_user_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the current profiles, with their display label and coordinates."""
    tracker = Tracker(spark, data_dir)
    users = build_user_records(tracker.profiles(), tracker.read("gazetteer"))
    return _csv_round_trip(
        select_core_columns(users, "user"), Warehouse(spark, out_dir), "csv/users"
    )


def export_login_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each repo's distinct posters and distinct commenters as numbered lists."""
    tracker = Tracker(spark, data_dir)
    posters = distinct_authors(tracker.issues(), "issue_user_login")
    commenters = distinct_authors(tracker.comments(), "comment_user_login")
    logins = posters.withColumn("role", F.lit("poster")).unionByName(
        commenters.withColumn("role", F.lit("commenter"))
    )
    indexed_df = with_group_index(logins, ["repo", "role"], ["login"], "position")
    sorted_df = indexed_df.orderBy("row_index").select(
        "repo", "role", "position", "login"
    )
    return _csv_round_trip(sorted_df, Warehouse(spark, out_dir), "csv/logins")
