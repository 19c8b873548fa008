"""Streaming jobs that update the wide table and per-thread metrics as comments arrive.

Each job tracks processed rows in a state table and updates its output from rows not yet in that
table. State is written last, so a batch replayed after an interruption either reprocesses the same
new rows or finds none.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.people import BOTS
from threadmill.functions.times import (
    DAY,
    HOUR,
    micros_between,
    seconds_between,
    time_bucket,
)
from threadmill.functions.totals import total
from threadmill.operators.joins import lookup_join
from threadmill.operators.ranking import get_latest_records
from threadmill.operators.shaping import union_by_name
from threadmill.operators.timelines import merge_spans, slot_spans
from threadmill.plans.wide import join_authors, join_comments_issues
from threadmill.records import exclude_bots, flatten_stored_comments, build_user_records
from threadmill.schemas import ISSUE_KEY
from threadmill.scratch import materialize
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.warehouse import Warehouse
from threadmill.streaming.runner import StreamJob


def widen_comment_batch(
    comments: DataFrame,
    _batch: int,
    versions: KeyedTable,
    wide: KeyedTable,
    authored_issues: KeyedTable,
    users: DataFrame,
    bots: Sequence[str],
) -> None:
    """Upsert the batch's new and updated comments into the wide table.

    The version and profile lookups use a narrow projection; comment text is joined back afterwards.
    """
    comments = comments.withColumn("_id", F.struct("comment_id"))
    metadata = comments.select(
        "_id", "comment_id", "fetched_at", *ISSUE_KEY, "comment_user_login"
    )
    updates = materialize(versions.newer(metadata, ["fetched_at"]))
    logins = updates.select("_id", "comment_user_login")
    authors = join_authors(logins, users, "comment", bots).drop("comment_user_login")
    enriched = get_latest_records(comments, ["_id"], ["fetched_at"]).join(
        authors.hint("merge"), "_id"
    )
    wide_rows = join_comments_issues(enriched, authored_issues.read_near(updates))
    wide.merge_wide(wide_rows, updates.select("comment_id"))
    versions.merge(
        updates.select("comment_id", "fetched_at"), updates.select("comment_id")
    )


def stream_wide_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bots: Sequence[str] = BOTS,
) -> DataFrame:
    """Enrich incoming comments with their issue and both authors' profiles, as of job start."""
    job = StreamJob(spark, data_dir, out_dir, "wide_table")
    users = materialize(
        build_user_records(job.tracker.profiles(), job.tracker.read("gazetteer"))
    )
    issues = Warehouse(spark).keyed_table("authored_issues", ISSUE_KEY)
    issues.replace(join_authors(job.tracker.issues(), users, "issue", bots))
    wide = job.keyed_table("issue_with_comments", ["comment_id"])
    handler = partial(
        widen_comment_batch,
        versions=job.keyed_table("versions", ["comment_id"]),
        wide=wide,
        authored_issues=issues,
        users=users,
        bots=bots,
    )
    job.catch_up(flatten_stored_comments(job.stream("issue_comments")), handler)
    return wide.read()


def total_comment_batch(
    comments: DataFrame,
    _batch: int,
    by_id: KeyedTable,
    by_thread: KeyedTable,
    totals: KeyedTable,
    bots: Sequence[str],
) -> None:
    """Recompute totals for the current and previous threads of new or updated comments."""
    updates = by_id.newer(comments, ["fetched_at"])
    new_mappings = updates.select(*ISSUE_KEY, "comment_id", "fetched_at")
    stored_mappings = (
        by_id.read_near(updates) if by_id.exists() else new_mappings.limit(0)
    )
    previous_mappings = stored_mappings.join(updates, "comment_id", "left_semi")
    affected_keys = materialize(
        new_mappings.unionByName(previous_mappings).drop("fetched_at")
    )
    by_thread.merge(exclude_bots(updates, "comment_user_login", bots), affected_keys)
    thread_keys = affected_keys.select(*ISSUE_KEY).distinct()
    updated_totals = (
        lookup_join(
            by_thread.read_near(affected_keys), thread_keys, ISSUE_KEY, "left_semi"
        )
        .groupBy(*ISSUE_KEY)
        .agg(
            F.count("*").alias("n_comments"),
            F.count_distinct("comment_user_login").alias("n_commenters"),
            total("comment_reactions_total_count").alias("reactions"),
            F.max("comment_created_at").alias("last_comment_at"),
        )
    )
    totals.merge(updated_totals, affected_keys.select(*ISSUE_KEY))
    by_id.merge(new_mappings, affected_keys.select("comment_id"))


def stream_thread_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bots: Sequence[str] = BOTS,
) -> DataFrame:
    """Maintain running totals per thread, counting only the latest version of each comment."""
    job = StreamJob(spark, data_dir, out_dir, "thread_totals")
    comments = flatten_stored_comments(
        job.stream("issue_comments", without=["body"])
    ).select(
        "comment_id",
        "fetched_at",
        *ISSUE_KEY,
        "comment_user_login",
        "comment_reactions_total_count",
        "comment_created_at",
    )
    totals = job.keyed_table("totals", ISSUE_KEY)
    handler = partial(
        total_comment_batch,
        by_id=job.keyed_table("places", ["comment_id"]),
        by_thread=job.keyed_table("comments", ISSUE_KEY),
        totals=totals,
        bots=bots,
    )
    job.catch_up(comments, handler)
    return totals.read()


def quick_replies(
    issues: DataFrame, comments: DataFrame, within_seconds: int
) -> DataFrame:
    """Join issues to the comments posted within `within_seconds` of issue creation.

    The range join uses time buckets of that length, so a comment is compared only with issue
    versions created in the same or the previous bucket.
    """
    bucket = time_bucket("created_at", within_seconds)
    bucketed_issues = issues.select(
        *ISSUE_KEY,
        F.col("created_at").alias("opened_at"),
        F.explode(F.array(bucket, bucket + 1)).alias("slot"),
    )
    delay = seconds_between("opened_at", "created_at")
    return (
        comments.withColumn("slot", bucket)
        .join(bucketed_issues, [*ISSUE_KEY, "slot"])
        .filter(
            micros_between("opened_at", "created_at").between(
                0, within_seconds * 1_000_000
            )
        )
        .select(*ISSUE_KEY, "comment_id", delay.alias("delay_seconds"))
    )


def match_reply_batch(
    posts: DataFrame,
    _batch: int,
    seen: KeyedTable,
    matches: KeyedTable,
    within_seconds: int,
) -> None:
    """Match new issues against all known comments, and new comments against all known issues."""
    new_posts = materialize(seen.newer(posts, also_by=["comment_id", "created_at"]))
    known_posts = (
        new_posts.unionByName(seen.read_near(new_posts)) if seen.exists() else new_posts
    )
    is_issue = F.isnull("comment_id")
    new_matches = union_by_name(
        quick_replies(
            issues.filter(is_issue), comments.filter(~is_issue), within_seconds
        )
        for issues, comments in ((new_posts, known_posts), (known_posts, new_posts))
    )
    matches.upsert(new_matches, [-F.col("delay_seconds")])
    seen.append(new_posts)


def _comment_events(job: StreamJob) -> DataFrame:
    comments = flatten_stored_comments(job.stream("issue_comments", without=["body"]))
    events = comments.selectExpr(
        *ISSUE_KEY, "comment_id", "comment_created_at AS created_at"
    )
    return events.dropna(subset=["number"])


def stream_quick_replies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    within_seconds: int = DAY,
) -> DataFrame:
    """Find comments posted soon after their issue was created, regardless of arrival order."""
    job = StreamJob(spark, data_dir, out_dir, "quick_replies")
    issues = job.stream("issues", without=["body"]).select(*ISSUE_KEY, "created_at")
    posts = union_by_name([_comment_events(job), issues])
    seen = job.keyed_table("posts", ISSUE_KEY)
    matches = job.keyed_table("matches", [*ISSUE_KEY, "comment_id"])
    handler = partial(
        match_reply_batch, seen=seen, matches=matches, within_seconds=within_seconds
    )
    job.catch_up(posts, handler)
    return matches.read()


def sessionize_batch(
    events: DataFrame,
    batch: int,
    seen: KeyedTable,
    sessions: KeyedTable,
    gap_seconds: int,
) -> None:
    """Merge the batch's new events with the stored sessions of their threads."""
    new_events = materialize(seen.newer(events, also_by=["comment_id", "created_at"]))
    thread_keys = new_events.select(*ISSUE_KEY).distinct()
    spans = slot_spans(new_events, ISSUE_KEY, "created_at", gap_seconds)
    if sessions.exists():
        spans = spans.unionByName(
            sessions.read_near(new_events).join(thread_keys, ISSUE_KEY, "left_semi")
        )
    sessions.merge(merge_spans(spans, ISSUE_KEY, gap_seconds), thread_keys, batch)
    seen.append(new_events)


def stream_discussion_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_seconds: int = 6 * HOUR,
    min_comments: int = 3,
) -> DataFrame:
    """Sessionize each thread by inactivity gap and return sessions with at least `min_comments`.

    Smaller sessions are also stored, because a late-arriving comment can merge two into a burst.
    """
    job = StreamJob(spark, data_dir, out_dir, "discussion_bursts")
    seen, sessions = (
        job.keyed_table(name, ISSUE_KEY) for name in ("events", "sessions")
    )
    handler = partial(
        sessionize_batch, seen=seen, sessions=sessions, gap_seconds=gap_seconds
    )
    job.catch_up(_comment_events(job), handler)
    bursts = sessions.read().filter(F.col("n_events") >= min_comments)
    return bursts.withColumnRenamed("n_events", "n_comments")
