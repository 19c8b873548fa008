"""Incremental refresh of the stored wide table, minimizing reads and rewrites."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.people import BOTS
from threadmill.functions.times import utc
from threadmill.operators.joins import lookup_join
from threadmill.operators.shaping import row_digest, sum_of_hashes, union_by_name
from threadmill.plans.wide import join_wide, wide_table
from threadmill.records import (
    current_comments,
    current_issues,
    exclude_bots,
    build_user_records,
)
from threadmill.scratch import materialize, materialize_with_metric
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse

_COUNT_COLUMNS = ("n_before", "n_after", "n_added", "n_removed", "n_changed")


def compare_wide_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count each repo's added, removed and changed rows. Only keys and row hashes are shuffled."""
    join_keys = ["repo", "comment_id"]
    old_hashes = before.select(*join_keys, row_digest(before).alias("old"))
    new_hashes = after.select(*join_keys, row_digest(after).alias("new"))
    return (
        old_hashes.join(new_hashes, join_keys, "full")
        .groupBy("repo")
        .agg(
            F.count("old").alias("n_before"),
            F.count("new").alias("n_after"),
            F.count_if(F.isnull("old")).alias("n_added"),
            F.count_if(F.isnull("new")).alias("n_removed"),
            F.count_if(F.col("old") != F.col("new")).alias("n_changed"),
        )
    )


def compute_input_fingerprints(tracker: Tracker, users: DataFrame) -> DataFrame:
    """Compute a fingerprint (`stamp`) of each repo's current records and their authors' profiles.

    Only the records' keys, fetch times and logins are used, so no issue or comment text is read.
    """
    issues = tracker.issues().select(
        "repo", "issue_user_login", F.xxhash64("number", "fetched_at")
    )
    comments = tracker.comments().select(
        "repo", "comment_user_login", F.xxhash64("fetched_at", "comment_id")
    )
    versions = issues.union(comments).toDF("repo", "login", "version")
    by_author = versions.groupBy("repo", "login").agg(
        sum_of_hashes("version").alias("versions")
    )
    profile_hashes = users.select(
        "login", row_digest(users.drop("fetched_at")).alias("profile")
    )
    return (
        lookup_join(by_author, profile_hashes, ["login"])
        .groupBy("repo")
        .agg(sum_of_hashes("versions", "profile").alias("stamp"))
    )


def _rebuild_repos(tracker: Tracker, users: DataFrame, repos: DataFrame) -> DataFrame:
    """Rebuild the wide rows for `repos`, reading only version columns of other repos' comments."""
    # Safe to broadcast: repos are table partitions, whose names the driver already holds.
    repo_names = F.broadcast(repos)
    fetches = tracker.comment_fetches()

    def filter_to_repos(df: DataFrame) -> DataFrame:
        return df.join(repo_names, "repo", "left_semi")

    other_repo_versions = fetches.select("comment_id", "fetched_at", "repo").join(
        repo_names, "repo", "left_anti"
    )
    comments = current_comments(
        union_by_name([filter_to_repos(fetches), other_repo_versions])
    )
    issues = current_issues(filter_to_repos(tracker.issue_fetches()))
    return join_wide(issues, filter_to_repos(comments), users, bots=())


def refresh(
    tracker: Tracker, warehouse: Warehouse, bots: Sequence[str] = BOTS
) -> DataFrame:
    """Update the stored wide table to match a full rebuild, and return change counts per repo.

    Only repos whose inputs changed since the last refresh are rebuilt and compared, and only those
    that differ are rewritten. If another job has written to the table, all repos are compared.
    """
    table = wide_table(warehouse)
    fingerprint_table = warehouse.table("issue_with_comments_stamps")
    profiles = exclude_bots(tracker.profiles(), "login", bots)
    users = materialize(build_user_records(profiles, tracker.read("gazetteer")))
    fingerprints = materialize(compute_input_fingerprints(tracker, users))
    previous_state = fingerprints.selectExpr("*", "0L AS n_after").limit(0)
    if fingerprint_table.exists():
        previous_state = fingerprint_table.read().filter(
            F.col("version") == F.lit(table.version())
        )
    if table.exists() and previous_state.isEmpty():
        previous_state = union_by_name(
            [previous_state, table.read().select("repo").distinct()]
        )
    unchanged_repos = previous_state.join(fingerprints, ["repo", "stamp"], "left_semi")
    all_repos = fingerprints.select("repo").union(previous_state.select("repo"))

    is_initial_load = not table.exists()
    if is_initial_load:
        written = table.replace(
            join_wide(tracker.issues(), tracker.comments(), users, bots=())
        )
        # Every row is an insert on the initial load, so only the keys are needed for the counts.
        rebuilt = written.select("repo", "comment_id")
        existing = rebuilt.limit(0)
    else:
        repos_to_rebuild = materialize(
            all_repos.subtract(unchanged_repos.select("repo"))
        )
        rebuilt = materialize(_rebuild_repos(tracker, users, repos_to_rebuild))
        existing = table.read_repos(repos_to_rebuild)
    unchanged_counts = unchanged_repos.selectExpr(
        "repo", "n_after AS n_before", "n_after"
    )
    report, n_stale = materialize_with_metric(
        union_by_name([compare_wide_tables(existing, rebuilt), unchanged_counts])
        .fillna(0, _COUNT_COLUMNS)
        .withColumn("rewritten", F.greatest("n_added", "n_removed", "n_changed") > 0),
        F.count_if("rewritten"),
    )
    if n_stale and not is_initial_load:
        stale_repos = report.filter("rewritten").select("repo")
        updates = rebuilt.join(F.broadcast(stale_repos), "repo", "left_semi")
        table.write_repos(updates.select(*rebuilt.columns), stale_repos)
    new_state = fingerprints.join(
        report.select("repo", "n_after"), "repo", "left"
    ).fillna(0, "n_after")
    fingerprint_table.replace(new_state.withColumn("version", F.lit(table.version())))
    return report.filter("n_before + n_after > 0")


def refresh_wide_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_built_at: datetime = utc(2024, 5, 25),
    bots: Sequence[str] = BOTS,
) -> DataFrame:
    """Refresh the stored wide table from all fetches, and report what changed in each repo.

    If the table does not exist, it is first built from the data fetched before `first_built_at`.
    """
    warehouse = Warehouse(spark, out_dir)
    if not wide_table(warehouse).exists():
        refresh(
            Tracker(spark, data_dir, fetched_before=first_built_at), warehouse, bots
        )
    return refresh(Tracker(spark, data_dir), warehouse, bots)
