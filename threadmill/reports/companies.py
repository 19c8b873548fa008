"""Reports on the company affiliations of issue and comment authors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.people import BOTS, company_key
from threadmill.functions.totals import total
from threadmill.operators.joins import join_as_of, lookup_join
from threadmill.operators.timelines import validity_periods
from threadmill.plans.wide import build_wide_table
from threadmill.reports.people import filter_human_comments, aggregate_engagement
from threadmill.schemas import ISSUE_KEY
from threadmill.sources.tracker import Tracker


def company_engagement(
    spark: SparkSession, data_dir: str, bots: Sequence[str] = BOTS
) -> DataFrame:
    """Count users, issues, comments and reactions received per repo and company."""
    tracker = Tracker(spark, data_dir)
    user_companies = tracker.profiles().select(
        "login", company_key("company").alias("company")
    )
    return aggregate_engagement(tracker, user_companies, "company", bots)


def issue_company_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize participants, their followers and their companies for each issue with comments."""

    def build_author_struct(entity: str) -> Column:
        return F.struct(
            F.col(f"{entity}_user_login").alias("login"),
            F.col(f"{entity}_user_followers").alias("followers"),
            company_key(f"{entity}_user_company").alias("company"),
        )

    return (
        build_wide_table(Tracker(spark, data_dir))
        .select(
            *ISSUE_KEY,
            F.inline(
                F.array(build_author_struct("issue"), build_author_struct("comment"))
            ),
        )
        .distinct()
        .groupBy(*ISSUE_KEY)
        .agg(
            F.count("*").alias("n_people"),
            total("followers").alias("followers"),
            F.sort_array(F.collect_set("company")).alias("companies"),
        )
        .withColumn("n_companies", F.array_size("companies"))
    )


def company_at_comment_time(
    spark: SparkSession, data_dir: str, bots: Sequence[str] = BOTS
) -> DataFrame:
    """Attribute each comment to the company in its author's profile snapshot as of comment time."""
    tracker = Tracker(spark, data_dir)
    comments = filter_human_comments(tracker.comments(), bots)
    joined = join_as_of(
        comments.select("comment_id", "login", "comment_created_at"),
        tracker.read("user_profiles")
        .select("login", "fetched_at", "company")
        .distinct(),
        key="login",
        event_time="comment_created_at",
        version_time="fetched_at",
    )
    company_changed = ~F.col("version.company").eqNullSafe(F.col("company"))
    return lookup_join(
        joined, tracker.profiles().select("login", "company"), ["login"], "left"
    ).select(
        "comment_id",
        "login",
        F.col("version.fetched_at").alias("profile_fetched_at"),
        F.col("version.company").alias("company_then"),
        F.col("company").alias("company_now"),
        (F.isnotnull("version") & company_changed).alias("has_changed"),
    )


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's company history, with validity periods, from profile snapshots.

    Differences in case, surrounding spaces or a leading `@` do not count as a company change.
    """
    snapshots = Tracker(spark, data_dir).read("user_profiles")
    snapshots = snapshots.withColumn("company", company_key("company"))
    periods = validity_periods(snapshots, ["login"], "fetched_at", ["company"])
    return periods.withColumnRenamed("n_snapshots", "n_fetches")
