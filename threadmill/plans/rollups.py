"""Aggregate tables derived from the wide table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.totals import total
from threadmill.operators.timelines import list_in_time_order, sorted_list
from threadmill.plans.wide import build_wide_table
from threadmill.schemas import ISSUE_KEY, ISSUE_REACTIONS
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse

_ISSUE_STATS = ("n_comments", *ISSUE_REACTIONS)
# The columns of the wide table that `summarize_issues` reads.
SUMMARIZED_COLUMNS = (
    *ISSUE_KEY,
    "title",
    *_ISSUE_STATS,
    "comment_id",
    "comment_created_at",
    "comment_user_name_company",
    "comment_reactions_total_count",
)


def summarize_issues(wide: DataFrame) -> DataFrame:
    """Return one row per issue with its counters, ordered commenters and total comment reactions.

    Issue-level counters repeat on every comment row, so they are used as grouping keys, not summed.
    Comments are sorted in chunks of bounded size, and the chunks are then concatenated per issue.
    """
    issue_columns = [*ISSUE_KEY, "title", *_ISSUE_STATS]
    chunks = list_in_time_order(
        wide,
        issue_columns,
        "comment_user_name_company",
        "comment_created_at",
        "comment_id",
        reactions=F.sum("comment_reactions_total_count"),
    )
    issues = chunks.groupBy(*issue_columns).agg(
        F.flatten(sorted_list("values", ["part"])).alias("commenters"),
        F.sum(F.array_size("values")).alias("n_rows"),
        total("reactions").alias("comment_reactions"),
    )
    return issues.select(
        *ISSUE_KEY, "title", "commenters", "n_rows", "comment_reactions", *_ISSUE_STATS
    )


def issue_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a summary of each commented issue and its commenters, omitting long text columns."""
    summary = summarize_issues(build_wide_table(Tracker(spark, data_dir)))
    return Warehouse(spark, out_dir).table("issue_summary").replace(summary)


def distinct_label_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues and wide rows per repo and label list. Label order is significant."""
    return (
        build_wide_table(Tracker(spark, data_dir))
        .groupBy("repo", "label_names")
        .agg(F.count_distinct("number").alias("n_issues"), F.count("*").alias("n_rows"))
    )


def explode_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues and logins per repo and commenter label, showing labels with multiple logins.

    These are the entries of the summary's commenter lists, counted without building the lists.
    """
    return (
        build_wide_table(Tracker(spark, data_dir))
        .groupBy("repo", F.col("comment_user_name_company").alias("name_company"))
        .agg(
            F.count_distinct("number").alias("n_issues"),
            F.count_distinct("comment_user_login").alias("n_logins"),
        )
    )
