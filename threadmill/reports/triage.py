"""Triage reports on issue priority, staleness, response times and backlog trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.functions.labels import label_set
from threadmill.functions.people import BOTS, is_maintainer, is_person
from threadmill.functions.times import DAY, period_start, seconds_between
from threadmill.functions.totals import zero_if_null
from threadmill.operators.joins import lookup_join
from threadmill.operators.ranking import top_n
from threadmill.operators.timelines import validity_periods
from threadmill.records import exclude_bots, filter_open
from threadmill.schemas import ISSUE_KEY
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse


def _aggregate_comments_by_issue(comments: DataFrame, bots: Sequence[str]) -> DataFrame:
    return (
        exclude_bots(comments, "comment_user_login", bots)
        .groupBy(*ISSUE_KEY)
        .agg(
            F.count("*").alias("n_counted"),
            F.sum("comment_reactions_total_count").alias("comment_reactions"),
            F.max("comment_created_at").alias("last_comment_at"),
        )
    )


def top_issues_by_reactions(
    spark: SparkSession, data_dir: str, n: int = 10, bots: Sequence[str] = BOTS
) -> DataFrame:
    """Return each repo's top `n` open issues by combined issue and comment reactions."""
    tracker = Tracker(spark, data_dir)
    scored_issues = (
        filter_open(exclude_bots(tracker.issues(), "issue_user_login", bots))
        .join(_aggregate_comments_by_issue(tracker.comments(), bots), ISSUE_KEY, "left")
        .select(
            *ISSUE_KEY,
            "title",
            zero_if_null("issue_reactions_total_count").alias("issue_reactions"),
            zero_if_null("comment_reactions").alias("comment_reactions"),
        )
        .withColumn("score", F.col("issue_reactions") + F.col("comment_reactions"))
    )
    return top_n(scored_issues, ["repo"], [F.desc("score"), "number"], n).select(
        "repo",
        "rank",
        "number",
        "title",
        "issue_reactions",
        "comment_reactions",
        "score",
    )


def stale_open_issues(
    spark: SparkSession,
    data_dir: str,
    min_idle_days: int = 180,
    bots: Sequence[str] = BOTS,
) -> DataFrame:
    """List open issues idle for `min_idle_days` as of the latest fetch, ignoring bot comments."""
    tracker = Tracker(spark, data_dir)
    as_of = tracker.read("issues").select(F.max("fetched_at")).scalar()
    return (
        filter_open(tracker.issues())
        .join(_aggregate_comments_by_issue(tracker.comments(), bots), ISSUE_KEY, "left")
        .withColumn(
            "last_activity_at", F.greatest("issue_created_at", "last_comment_at")
        )
        .select(
            *ISSUE_KEY,
            "title",
            "last_activity_at",
            F.floor(seconds_between("last_activity_at", as_of) / DAY)
            .cast("int")
            .alias("idle_days"),
            zero_if_null("n_counted").alias("n_comments"),
        )
        .filter(F.col("idle_days") >= min_idle_days)
    )


def first_response_times(
    spark: SparkSession, data_dir: str, bots: Sequence[str] = BOTS
) -> DataFrame:
    """Compute each issue's time to first response from another person and from a maintainer."""
    tracker = Tracker(spark, data_dir)
    issues = tracker.issues().select(*ISSUE_KEY, "issue_user_login", "issue_created_at")
    responses = lookup_join(tracker.comments(), issues, ISSUE_KEY).filter(
        is_person("comment_user_login", bots)
        & ~F.col("comment_user_login").eqNullSafe(F.col("issue_user_login"))
        & (F.col("comment_created_at") >= F.col("issue_created_at"))
    )
    wait_seconds = seconds_between("issue_created_at", "comment_created_at")
    by_maintainer = is_maintainer("comment_author_association")
    sort_key = F.struct("comment_created_at", "comment_id")
    first_responses = responses.groupBy(*ISSUE_KEY).agg(
        F.min_by("comment_user_login", sort_key).alias("responder"),
        F.min(wait_seconds).alias("wait_seconds"),
        F.min(F.when(by_maintainer, wait_seconds)).alias("maintainer_wait_seconds"),
    )
    return tracker.issue_keys().join(first_responses, ISSUE_KEY, "left")


def monthly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed and outstanding issues per repo and month, filling inactive months.

    Currently open issues are treated as never having been closed. The window runs over one row
    per month.
    """
    is_closed = (F.col("state") == "closed") & F.isnotnull("closed_at")
    closed_at = F.when(is_closed, F.greatest("issue_created_at", "closed_at"))
    monthly_counts = (
        Tracker(spark, data_dir)
        .issues()
        .select(
            "repo", F.col("issue_created_at").alias("opened"), closed_at.alias("closed")
        )
        .unpivot("repo", ["opened", "closed"], "event", "time")
        .dropna()
        .groupBy("repo", period_start("time", "month").alias("busy_month"))
        .agg(
            F.count_if(F.col("event") == "opened").alias("n_opened"),
            F.count_if(F.col("event") == "closed").alias("n_closed"),
        )
    )
    window = Window.partitionBy("repo").orderBy("busy_month")
    gap_end = F.coalesce(
        F.add_months(F.lead("busy_month").over(window), -1), "busy_month"
    )
    n_gap_months = F.months_between(gap_end, "busy_month").cast("int")
    backlog = F.sum(F.col("n_opened") - F.col("n_closed")).over(window)
    is_active_month = F.col("offset") == 0
    return (
        monthly_counts.withColumns({"backlog": backlog, "n_quiet": n_gap_months})
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "n_quiet")))
        .select(
            "repo",
            F.add_months("busy_month", "offset").alias("month"),
            F.when(is_active_month, F.col("n_opened")).otherwise(0).alias("n_opened"),
            F.when(is_active_month, F.col("n_closed")).otherwise(0).alias("n_closed"),
            "backlog",
        )
    )


def issue_state_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history of each issue's state, title and label set, with validity periods."""
    snapshots = Tracker(spark, data_dir).issue_fetches()
    snapshots = snapshots.withColumn("label_names", label_set("label_names"))
    history = validity_periods(
        snapshots, ISSUE_KEY, "fetched_at", ["state", "title", "label_names"]
    )
    table = Warehouse(spark, out_dir).table("issue_state_history")
    return table.replace(history.withColumnRenamed("n_snapshots", "n_fetches"))
