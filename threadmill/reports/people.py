"""Reports on user participation, activity and retention in each repo."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.functions.people import BOTS, NULL_GROUP_LABEL, is_listed_bot, is_person
from threadmill.functions.text import mentioned_logins
from threadmill.functions.times import period_start
from threadmill.functions.totals import total
from threadmill.operators.joins import lookup_join, with_group_total
from threadmill.operators.ranking import top_n
from threadmill.records import current_comments, build_user_records
from threadmill.sources.tracker import Tracker


def summarize_activity(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Aggregate activity by `repo` and `login`. All deleted accounts share the null login."""

    def normalize_posts(df: DataFrame, entity: str) -> DataFrame:
        return df.select(
            "repo",
            F.col(f"{entity}_user_login").alias("login"),
            F.col(f"{entity}_user_type").eqNullSafe("Bot").alias("typed_as_bot"),
            F.col(f"{entity}_created_at").alias("created_at"),
            F.col(f"{entity}_reactions_total_count").alias("reactions"),
            F.lit(entity == "issue").alias("is_issue"),
        )

    return (
        normalize_posts(issues, "issue")
        .unionByName(normalize_posts(comments, "comment"))
        .groupBy("repo", "login")
        .agg(
            F.count_if("is_issue").alias("n_issues"),
            F.count_if(~F.col("is_issue")).alias("n_comments"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            total("reactions").alias("reactions"),
            F.bool_or("typed_as_bot").alias("typed_as_bot"),
        )
    )


def aggregate_engagement(
    tracker: Tracker, user_groups: DataFrame, group_col: str, bots: Sequence[str]
) -> DataFrame:
    """Aggregate human activity by repo and `group_col`, looked up by login in `user_groups`."""
    activity = summarize_activity(tracker.issues(), tracker.comments()).filter(
        is_person("login", bots)
    )
    return (
        lookup_join(activity, user_groups, ["login"], "left")
        .groupBy(
            "repo", F.coalesce(group_col, F.lit(NULL_GROUP_LABEL)).alias(group_col)
        )
        .agg(
            F.count("*").alias("n_people"),
            *(
                F.sum(name).alias(name)
                for name in ("n_issues", "n_comments", "reactions")
            ),
        )
    )


def filter_human_comments(comments: DataFrame, bots: Sequence[str]) -> DataFrame:
    """Drop comments by unknown authors or listed bots, and rename the author column to `login`."""
    return comments.withColumnRenamed("comment_user_login", "login").filter(
        is_person("login", bots)
    )


def repo_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each repo's issue and comment authors, with post counts and first and last post times."""
    tracker = Tracker(spark, data_dir)
    return (
        summarize_activity(tracker.issues(), tracker.comments())
        .dropna(subset=["login"])
        .select("repo", "login", "n_issues", "n_comments", "first_at", "last_at")
    )


def bot_activity_report(
    spark: SparkSession, data_dir: str, bots: Sequence[str] = BOTS
) -> DataFrame:
    """Compute each bot's share of a repo's posts, including bots not listed in `bots`.

    An unlisted account is a bot if its login ends in `[bot]` or any of its posts has the user
    type `Bot`.
    """
    tracker = Tracker(spark, data_dir)
    n_posts = F.col("n_issues") + F.col("n_comments")
    counts = summarize_activity(tracker.issues(), tracker.comments()).drop(
        "first_at", "last_at", "reactions"
    )
    counts = with_group_total(counts, ["repo"], n_posts)
    is_listed = is_listed_bot("login", bots)
    is_bot = is_listed | F.col("login").endswith("[bot]") | F.col("typed_as_bot")
    bot_logins = counts.filter(is_bot).select("login").distinct()
    return lookup_join(counts, bot_logins, ["login"], "left_semi").select(
        "repo",
        "login",
        is_listed.alias("is_listed"),
        "n_issues",
        "n_comments",
        (n_posts / F.col("group_total")).alias("share"),
    )


def top_commenters(
    spark: SparkSession, data_dir: str, n: int = 10, bots: Sequence[str] = BOTS
) -> DataFrame:
    """Rank each repo's most active commenters, with their share of its human-authored comments."""
    tracker = Tracker(spark, data_dir)
    counts = (
        filter_human_comments(tracker.comments(), bots)
        .groupBy("repo", "login")
        .agg(
            F.count("*").alias("n_comments"),
            total("comment_reactions_total_count").alias("reactions"),
        )
    )
    order_by = [F.desc("n_comments"), F.desc("reactions"), "login"]
    top_users = top_n(
        with_group_total(counts, ["repo"], "n_comments"), ["repo"], order_by, n
    )
    display_names = build_user_records(tracker.profiles()).select(
        "login", "name_company"
    )
    share = F.col("n_comments") / F.col("group_total")
    return lookup_join(top_users, display_names, ["login"], "left").select(
        "repo",
        "rank",
        "login",
        "name_company",
        "n_comments",
        "reactions",
        share.alias("share"),
    )


def commenter_retention(
    spark: SparkSession, data_dir: str, bots: Sequence[str] = BOTS
) -> DataFrame:
    """Compute quarterly commenter retention per repo, with cohorts based on first active quarter.

    Both windows run over one row per quarter, so their partitions stay small even for very
    active users.
    """
    active_quarters = (
        filter_human_comments(Tracker(spark, data_dir).comments(), bots)
        .select(
            "repo",
            "login",
            period_start("comment_created_at", "quarter").alias("quarter"),
        )
        .distinct()
        .withColumn(
            "cohort", F.min("quarter").over(Window.partitionBy("repo", "login"))
        )
    )
    quarters_later = (F.months_between("quarter", "cohort") / 3).cast("int")
    return (
        active_quarters.groupBy(
            "repo", "cohort", quarters_later.alias("quarters_later")
        )
        .agg(F.count("*").alias("n_active"))
        # Every user is active in their first quarter, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("repo", "cohort"))
        )
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def mention_edges(
    spark: SparkSession, data_dir: str, bots: Sequence[str] = BOTS
) -> DataFrame:
    """Extract who calls on whom with @mentions. The texts themselves are never shuffled."""
    tracker = Tracker(spark, data_dir)
    snapshots = tracker.comment_fetches().withColumn(
        "mentions", mentioned_logins("comment_text")
    )
    edges = (
        filter_human_comments(current_comments(snapshots), bots)
        .withColumn("mentioned", F.explode("mentions"))
        .groupBy("repo", "login", "mentioned")
        .agg(
            F.count("*").alias("n_comments"),
            F.min("comment_created_at").alias("first_at"),
        )
    )
    profiles = tracker.read("user_profiles")
    lookup = profiles.selectExpr(
        "lower(login) AS mentioned", "true AS has_profile"
    ).distinct()
    return lookup_join(edges, lookup, ["mentioned"], "left").select(
        *edges.columns, F.isnotnull("has_profile").alias("has_profile")
    )
