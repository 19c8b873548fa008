"""Streaming jobs for a running crawl: issue ingestion, error rates and the profile fetch queue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.keys import (
    API_URL,
    PROFILE_FILE,
    PROFILE_URL,
    render_template,
)
from threadmill.ingest.documents import parse_issues
from threadmill.ingest.payloads import (
    LANDED_TABLES,
    validate_payloads,
    split_error_payloads,
)
from threadmill.operators.shaping import union_by_name
from threadmill.schemas import FETCH_ORDER, ISSUE_KEY
from threadmill.session import run_in_parallel
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.table import Table
from threadmill.streaming.runner import StreamJob


def ingest_issue_batch(
    files: DataFrame, batch: int, issues: KeyedTable, quarantine: Table
) -> None:
    """Upsert a batch's valid issue documents and quarantine the rest."""
    valid, rejected = split_error_payloads(parse_issues(files))
    records = valid.selectExpr(
        *ISSUE_KEY,
        *FETCH_ORDER,
        "title",
        "issue_text",
        "issue_user_login",
        "state",
        "label_names",
        "n_comments",
        "issue_updated_at AS updated_at",
    )
    run_in_parallel(
        lambda: issues.upsert(records, FETCH_ORDER),
        lambda: quarantine.append(rejected, batch),
    )


def stream_issue_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming issue detail documents into the issue table, handling out-of-order data."""
    job = StreamJob(spark, data_dir, out_dir, "issue_ingest")
    issues = job.keyed_table("issues", ISSUE_KEY)
    handler = partial(
        ingest_issue_batch, issues=issues, quarantine=job.table("quarantine")
    )
    job.catch_up(job.stream("issue_files"), handler)
    return issues.read().drop("fetched_at")


def hourly_error_rates(validated: DataFrame) -> DataFrame:
    """Count fetches and failures by kind and UTC hour, for batch or streaming input."""
    return (
        validated.groupBy("kind", F.window("fetched_at", "1 hour"))
        .agg(
            F.count("*").alias("n_fetches"),
            F.count("reason").alias("n_bad"),
            F.count("message").alias("n_error_bodies"),
        )
        .selectExpr(
            "kind",
            "window.start AS window_start",
            "n_fetches",
            "n_bad",
            "n_error_bodies",
            "n_bad / n_fetches AS bad_share",
        )
    )


def stream_fetch_error_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the crawl's hourly error rate to detect rate limiting.

    Unlike the other jobs, this uses Spark's state store: its state grows only three rows per hour.
    """
    job = StreamJob(spark, data_dir, out_dir, "fetch_error_windows")
    validated = union_by_name(
        validate_payloads(job.stream(table), kind)
        for kind, table in LANDED_TABLES.items()
    )
    windows = job.keyed_table("windows", ["kind", "window_start"])

    def upsert_windows(updates: DataFrame, _batch: int) -> None:
        windows.upsert(updates, ["n_fetches"])

    job.catch_up(hourly_error_rates(validated), upsert_windows, mode="update")
    return windows.read()


def queue_login_batch(
    logins: DataFrame, _batch: int, queue: KeyedTable, profiles: DataFrame, api_url: str
) -> None:
    """Enqueue the batch's logins that have no stored profile and are not already queued."""
    known_logins = profiles.select("login").distinct()
    unknown_logins = logins.dropna().distinct().join(known_logins, "login", "left_anti")
    requests = unknown_logins.select(
        "login",
        render_template(PROFILE_URL, api=F.lit(api_url), login="login").alias("url"),
        render_template(PROFILE_FILE, login="login").alias("file_name"),
    )
    queue.upsert(requests)


def stream_profile_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    api_url: str = API_URL,
) -> DataFrame:
    """Enqueue one profile fetch for each new author without a stored profile."""
    job = StreamJob(spark, data_dir, out_dir, "profile_queue")
    logins = union_by_name(
        job.stream(table, without=["body"]).select("author.login")
        for table in ("issues", "issue_comments")
    )
    queue = job.keyed_table("queue", ["login"])
    profiles = job.tracker.read("user_profiles")
    handler = partial(
        queue_login_batch, queue=queue, profiles=profiles, api_url=api_url
    )
    job.catch_up(logins, handler)
    return queue.read()
