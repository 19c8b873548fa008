"""The wide table: one row per comment, with its issue and the profiles of both authors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.people import BOTS, is_listed_bot
from threadmill.operators.joins import lookup_join
from threadmill.records import exclude_bots, build_user_records
from threadmill.schemas import COMMENT_REACTIONS, ISSUE_KEY, ISSUE_REACTIONS
from threadmill.scratch import materialize
from threadmill.sources.table import Table
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse

# Profile columns included for each author, followed by the wide table's columns in output order.
PROFILE_COLUMNS = (
    "name",
    "company",
    "name_company",
    "email",
    "followers",
    "location",
    "location_lat",
    "location_lon",
)
ISSUE_COLUMNS = (
    "number",
    "title",
    "issue_text",
    "label_names",
    "issue_user_login",
    "author_association",
    *(f"issue_user_{name}" for name in PROFILE_COLUMNS),
    "issue_created_at",
    "issue_updated_at",
    *ISSUE_REACTIONS,
    "n_comments",
)
COMMENT_COLUMNS = (
    "comment_text",
    "comment_user_login",
    *(f"comment_user_{name}" for name in PROFILE_COLUMNS),
    "comment_created_at",
    "comment_updated_at",
    *COMMENT_REACTIONS,
)
WIDE_COLUMNS = (*ISSUE_COLUMNS, *COMMENT_COLUMNS, "repo", "comment_id")


def _user_scope_keys(users: DataFrame) -> list[str]:
    """Return `repo` as an additional join key if `users` is scoped by repo."""
    return ["repo"] if "repo" in users.columns else []


def prefix_profile(users: DataFrame, entity: str) -> DataFrame:
    """Select the login and profile columns, prefixed for the `issue` or `comment` author."""
    prefixed_cols = [
        f"{name} AS {entity}_user_{name}" for name in ("login", *PROFILE_COLUMNS)
    ]
    return users.selectExpr(*_user_scope_keys(users), *prefixed_cols)


def join_authors(
    posts: DataFrame,
    users: DataFrame,
    entity: str,
    bots: Sequence[str] = BOTS,
    how: str = "inner",
) -> DataFrame:
    """Join issues or comments to their author profiles, excluding listed bots."""
    login_col = f"{entity}_user_login"
    keys = [*_user_scope_keys(users), login_col]
    return lookup_join(
        exclude_bots(posts, login_col, bots), prefix_profile(users, entity), keys, how
    )


def join_comments_issues(comments: DataFrame, issues: DataFrame) -> DataFrame:
    """Join comments to issues. Both inputs must already include their author profiles."""
    joined = lookup_join(comments, issues.selectExpr("repo", *ISSUE_COLUMNS), ISSUE_KEY)
    return joined.selectExpr(*WIDE_COLUMNS)


def join_wide(
    issues: DataFrame, comments: DataFrame, users: DataFrame, bots: Sequence[str] = BOTS
) -> DataFrame:
    """Build the wide table, dropping comments that lack an issue or either author's profile.

    Profiles are joined to each side first, so no join has to process the issue text after it
    has been duplicated onto every comment.
    """
    return join_comments_issues(
        join_authors(comments, users, "comment", bots),
        join_authors(issues, users, "issue", bots),
    )


def join_wide_outer(
    issues: DataFrame, comments: DataFrame, users: DataFrame, bots: Sequence[str] = BOTS
) -> DataFrame:
    """Build the wide table, retaining authors without a profile and issues without comments.

    Unanswered issues are added with a union because an outer join would prevent Spark from
    splitting the skewed partition of a very long thread across tasks.
    """
    issues_df = join_authors(issues, users, "issue", bots, "left")
    comments_df = join_authors(comments, users, "comment", bots, "left")
    answered_keys = (
        exclude_bots(comments, "comment_user_login", bots).select(*ISSUE_KEY).distinct()
    )
    unanswered = issues_df.join(answered_keys, ISSUE_KEY, "left_anti").selectExpr(
        "repo", *ISSUE_COLUMNS
    )
    return join_comments_issues(comments_df, issues_df).unionByName(
        unanswered, allowMissingColumns=True
    )


def build_wide_table(
    tracker: Tracker, bots: Sequence[str] = BOTS, geocode: bool = False
) -> DataFrame:
    """Build the wide table from the latest records, unmaterialized so reports can prune columns."""
    users = build_user_records(
        tracker.profiles(), tracker.read("gazetteer") if geocode else None
    )
    return join_wide(tracker.issues(), tracker.comments(), users, bots)


def build_full_wide_table(tracker: Tracker, bots: Sequence[str] = BOTS) -> DataFrame:
    """Build the wide table with a plan optimized for reading every column.

    The user table is materialized once. The profile join uses only comment ids and logins, so
    comment text is shuffled just twice: for deduplication and for the join to issues.
    """
    users = materialize(
        build_user_records(tracker.profiles(), tracker.read("gazetteer"))
    )
    comments = tracker.comments()
    logins = comments.select("comment_id", "comment_user_login")
    authors = join_authors(logins, users, "comment", bots).drop("comment_user_login")
    issues = join_authors(tracker.issues(), users, "issue", bots)
    return join_comments_issues(comments.join(authors, "comment_id"), issues)


def wide_table(warehouse: Warehouse) -> Table:
    """Return the stored wide table, a Parquet table partitioned by repo."""
    return warehouse.table("issue_with_comments", partition_by=["repo"])


def comment_outcomes(
    issues: DataFrame,
    comments: DataFrame,
    profiles: DataFrame,
    bots: Sequence[str] = BOTS,
) -> DataFrame:
    """Assign each comment an `outcome`: `kept`, or the first reason the wide table drops it."""
    logins = profiles.select("login").distinct()

    def flag_authors(posts: DataFrame, entity: str, *extra_cols: str) -> DataFrame:
        login_col = f"{entity}_user_login"
        lookup = logins.select(
            F.col("login").alias(login_col), F.lit(True).alias("has_profile")
        )
        return lookup_join(posts, lookup, [login_col], "left").select(
            *ISSUE_KEY,
            *extra_cols,
            is_listed_bot(login_col, bots).alias(f"{entity}_by_bot"),
            F.isnull("has_profile").alias(f"{entity}_lacks_profile"),
        )

    outcome = (
        F.when(F.isnull("number"), "bad_url")
        .when(F.col("comment_by_bot"), "bot_comment")
        .when(F.isnull("issue_by_bot"), "no_issue")
        .when(F.col("issue_by_bot"), "bot_issue")
        .when(F.col("issue_lacks_profile"), "no_issue_profile")
        .when(F.col("comment_lacks_profile"), "no_comment_profile")
        .otherwise("kept")
    )
    joined = lookup_join(
        flag_authors(comments, "comment", "comment_id"),
        flag_authors(issues, "issue"),
        ISSUE_KEY,
        "left",
    )
    return joined.select("comment_id", *ISSUE_KEY, outcome.alias("outcome"))


def issue_with_comments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    repos: Sequence[str] | None = None,
    bots: Sequence[str] = BOTS,
) -> DataFrame:
    """Write the wide table for some or all repos, then read back and return the stored table."""
    tracker = Tracker(spark, data_dir, repos)
    table = wide_table(Warehouse(spark, out_dir))
    table.write_repos(build_full_wide_table(tracker, bots), tracker.read("issues"))
    return table.read()


def issue_with_comments_outer(
    spark: SparkSession, data_dir: str, bots: Sequence[str] = BOTS
) -> DataFrame:
    """Build the wide table, including unanswered issues and authors without a profile."""
    tracker = Tracker(spark, data_dir)
    users = build_user_records(tracker.profiles(), tracker.read("gazetteer"))
    return join_wide_outer(tracker.issues(), tracker.comments(), users, bots)


def wide_table_losses(
    spark: SparkSession, data_dir: str, bots: Sequence[str] = BOTS
) -> DataFrame:
    """Count the comments kept in or dropped from the wide table, by repo and drop reason."""
    tracker = Tracker(spark, data_dir)
    return (
        comment_outcomes(
            tracker.issues(), tracker.comments(), tracker.read("user_profiles"), bots
        )
        .groupBy("repo", "outcome")
        .agg(
            F.count("*").alias("n_comments"),
            F.count_distinct("number").alias("n_threads"),
        )
    )
