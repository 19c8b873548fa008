"""Reconcile the documents a crawl was expected to fetch with the files it saved.

Each of the three stages writes these tables, where NAME is the stage name:

    landed/NAME    every expected document with its status: ok, error or missing
    raw/NAME       the latest valid payload of each document, as JSON lines
    refetch/NAME   the documents that must be fetched again
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions import keys
from threadmill.functions.people import BOTS
from threadmill.ingest.entities import StageRowCounts, write_comments, write_issues
from threadmill.ingest.listings import listed_issues
from threadmill.ingest.payloads import validate_payloads, validate_threads
from threadmill.models.settings import default_title_model
from threadmill.operators.joins import lookup_join
from threadmill.operators.ranking import get_latest_records
from threadmill.schemas import FETCH_ORDER, ISSUE_KEY
from threadmill.scratch import materialize
from threadmill.session import run_in_parallel
from threadmill.sources.table import JSON_LINES, Table, WriteResult
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse

_REPO_FILE_KEY = ["repo", "file_name"]


def resolve_files(
    expected: DataFrame, validated: DataFrame, key: Sequence[str], **metrics: Column
) -> DataFrame:
    """Add each expected file's `status`, and its latest valid fetch's `fetch_id` and `metrics`."""
    is_valid = F.isnull("reason")
    fetches = validated.select(
        *key,
        "fetched_at",
        is_valid.alias("is_good"),
        F.when(is_valid, F.col("fetch_id")).alias("fetch_id"),
        *(F.when(is_valid, metric).alias(name) for name, metric in metrics.items()),
    )
    best_fetches = get_latest_records(fetches, key, ["is_good", *FETCH_ORDER])
    status = (
        F.when(F.col("is_good"), "ok")
        .when(~F.col("is_good"), "error")
        .otherwise("missing")
    )
    return lookup_join(expected, best_fetches, key, "left").select(
        *expected.columns, status.alias("status"), "fetch_id", *metrics
    )


def resolve_issue_details(
    issue_keys: DataFrame, files: DataFrame, api_url: str
) -> DataFrame:
    """Match each listed issue to its detail document."""
    url = keys.render_template(
        keys.ISSUE_URL, api=F.lit(api_url), repo="repo", number="number"
    )
    file_name = keys.render_template(keys.ISSUE_FILE, number=keys.padded_key("number"))
    expected = issue_keys.select(
        *ISSUE_KEY, file_name.alias("file_name"), url.alias("url")
    )
    return resolve_files(expected, validate_payloads(files, "issue"), _REPO_FILE_KEY)


def resolve_comments(issues: DataFrame, files: DataFrame) -> DataFrame:
    """Match each issue to its thread, and flag threads with fewer comments than declared."""
    number = keys.padded_key(keys.number_from_comments_endpoint("comments_url"))
    file_name = keys.render_template(keys.THREAD_FILE, number=number)
    expected = issues.select(*ISSUE_KEY, file_name.alias("file_name"), "n_comments")
    n_landed = F.array_size(F.array_distinct(F.array_compact("comment_ids"))).cast(
        "bigint"
    )
    return resolve_files(
        expected, validate_threads(files), _REPO_FILE_KEY, n_landed=n_landed
    ).select(
        *ISSUE_KEY,
        "file_name",
        "status",
        "fetch_id",
        F.col("n_comments").alias("n_declared"),
        "n_landed",
        (F.col("n_landed") < F.col("n_comments")).eqNullSafe(True).alias("is_short"),
    )


def combine_participants(posters: DataFrame, commenters: DataFrame) -> DataFrame:
    """Return one row per login in either input, with `is_poster` and `is_commenter` flags."""
    poster_logins = posters.select("login", F.lit(True).alias("posted"))
    commenter_logins = commenters.select("login", F.lit(False).alias("posted"))
    return (
        poster_logins.unionByName(commenter_logins)
        .groupBy("login")
        .agg(
            F.bool_or("posted").alias("is_poster"),
            (~F.bool_and("posted")).alias("is_commenter"),
        )
    )


def resolve_users(participants: DataFrame, files: DataFrame, api_url: str) -> DataFrame:
    """Match each login to its profile, regardless of which repo's crawl saved it."""
    expected = participants.withColumns(
        {
            "file_name": keys.render_template(keys.PROFILE_FILE, login="login"),
            "url": keys.render_template(
                keys.PROFILE_URL, api=F.lit(api_url), login="login"
            ),
        }
    )
    return resolve_files(expected, validate_payloads(files, "profile"), ["file_name"])


def _write_resolved_files(
    warehouse: Warehouse,
    name: str,
    resolved: DataFrame,
    files: DataFrame,
    key: Sequence[str],
    repos: DataFrame | None = None,
    refetch_filter: str = "status != 'ok'",
) -> StageRowCounts:
    def overwrite(table: Table, df: DataFrame) -> WriteResult:
        return table.write(df) if repos is None else table.write_repos(df, repos)

    landed = materialize(resolved)
    payloads = files.join(landed.filter("status = 'ok'"), "fetch_id", "left_semi")
    landed_result, refetch_result, _ = run_in_parallel(
        lambda: overwrite(warehouse.table(f"landed/{name}"), landed),
        lambda: overwrite(
            warehouse.table(f"refetch/{name}"), landed.filter(refetch_filter)
        ),
        lambda: warehouse.keyed_table(f"raw/{name}", key, JSON_LINES).upsert(
            payloads, FETCH_ORDER
        ),
    )
    return StageRowCounts(files, landed_result, refetch_result.n_rows)


def store_issue_details(
    tracker: Tracker, warehouse: Warehouse, bots: Sequence[str], api_url: str
) -> StageRowCounts:
    """Land the details of the issues in each repo's latest listing.

    Listing files whose path does not identify a crawl or page go to `quarantine/listings`.
    """
    misnamed = tracker.misnamed_listings()
    if misnamed is not None:
        rejected = misnamed.withColumn("reason", F.lit("bad_name"))
        warehouse.table("quarantine/listings").replace(rejected)
    pages = tracker.read("listing_pages")
    files = tracker.read("issue_files")
    resolved = resolve_issue_details(listed_issues(pages, bots), files, api_url)
    return _write_resolved_files(
        warehouse, "issues", resolved, files, _REPO_FILE_KEY, pages.select("repo")
    )


def store_comment_threads(
    tracker: Tracker, warehouse: Warehouse, issues: DataFrame
) -> StageRowCounts:
    """Land the comment threads of the stored `issues` that belong to the crawled repos."""
    repos = tracker.crawled_repos()
    files = tracker.read("comment_files")
    issues = lookup_join(issues, repos, ["repo"], "left_semi")
    resolved = resolve_comments(issues, files)
    refetch_filter = "status != 'ok' OR is_short"
    return _write_resolved_files(
        warehouse, "threads", resolved, files, _REPO_FILE_KEY, repos, refetch_filter
    )


def store_user_profiles(
    tracker: Tracker, warehouse: Warehouse, api_url: str
) -> StageRowCounts:
    """Land the profiles of the stored posters and commenters."""
    participants = combine_participants(
        warehouse.table("posters").read(), warehouse.table("commenters").read()
    )
    files = tracker.read("profile_files")
    resolved = resolve_users(participants, files, api_url)
    return _write_resolved_files(warehouse, "profiles", resolved, files, ["file_name"])


def _ensure_issue_tables(tracker: Tracker, warehouse: Warehouse) -> None:
    if not all(warehouse.table(name).exists() for name in ("issues", "posters")):
        write_issues(tracker, warehouse, default_title_model(tracker.spark))


def _ensure_comment_tables(tracker: Tracker, warehouse: Warehouse) -> None:
    if not all(warehouse.table(name).exists() for name in ("comments", "commenters")):
        write_comments(tracker, warehouse)


def land_issue_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bots: Sequence[str] = BOTS,
    api_url: str = keys.API_URL,
) -> DataFrame:
    """Store the detail document of every open issue, and report missing or failed fetches."""
    tracker = Tracker(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    return store_issue_details(tracker, warehouse, bots, api_url).written.read()


def land_comment_threads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every known issue's thread, and report missing, failed or incomplete fetches.

    The issue table is built first if it does not exist in the output directory.
    """
    tracker = Tracker(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    _ensure_issue_tables(tracker, warehouse)
    issues = warehouse.table("issues").read()
    return store_comment_threads(tracker, warehouse, issues).written.read()


def land_user_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    api_url: str = keys.API_URL,
) -> DataFrame:
    """Store every participant's profile, and report missing or failed fetches.

    The poster and commenter tables are built first if they do not exist in the output directory.
    """
    tracker = Tracker(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    run_in_parallel(
        lambda: _ensure_issue_tables(tracker, warehouse),
        lambda: _ensure_comment_tables(tracker, warehouse),
    )
    return store_user_profiles(tracker, warehouse, api_url).written.read()
