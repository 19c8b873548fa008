"""Merge a new crawl into the stored issue and comment tables.

The most recently fetched version of a record replaces the whole row. Rows are never hard-deleted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.keys import THREAD_FILE, padded_key, render_template
from threadmill.ingest import documents
from threadmill.ingest.payloads import parse_payloads, split_error_payloads
from threadmill.operators.joins import lookup_join
from threadmill.operators.ranking import get_latest_records
from threadmill.schemas import FETCH_ORDER, ISSUE_KEY
from threadmill.scratch import materialize
from threadmill.session import run_in_parallel
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse

_ISSUE_VALUE_COLUMNS = (
    "title",
    "issue_text",
    "state",
    "label_names",
    "n_comments",
    "reactions_total",
    "updated_at",
)
_COMMENT_VALUE_COLUMNS = (
    "repo",
    "number",
    "comment_text",
    "updated_at",
    "reactions_total",
)


def _strip_entity_prefix(records: DataFrame, entity: str) -> DataFrame:
    return records.withColumnsRenamed(
        {
            f"{entity}_reactions_total_count": "reactions_total",
            f"{entity}_updated_at": "updated_at",
        }
    )


def to_issue_merge_schema(records: DataFrame) -> DataFrame:
    """Convert issue records to the schema of the merged issue table."""
    return _strip_entity_prefix(records, "issue").select(
        *ISSUE_KEY, *_ISSUE_VALUE_COLUMNS, "fetched_at"
    )


def to_comment_merge_schema(records: DataFrame) -> DataFrame:
    """Convert comment records to the schema of the merged comment table."""
    return _strip_entity_prefix(records, "comment").select(
        "comment_id",
        *_COMMENT_VALUE_COLUMNS,
        "fetched_at",
        F.lit(False).alias("is_vanished"),
    )


def _with_merge_actions(
    table: KeyedTable,
    existing: DataFrame,
    upserted: DataFrame,
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the merged table with an `action` for each row. Only upserted rows are compared."""
    key = list(table.keys)
    previous_values = existing.select(*key, F.struct(*value_columns).alias("earlier"))
    action = F.when(F.isnull("earlier"), "inserted").when(
        F.col("earlier") != F.struct(*value_columns), "updated"
    )
    replaced = previous_values.join(upserted, key, "left_semi")
    actions = upserted.join(replaced, key, "left").select(*key, action.alias("action"))
    return table.read().join(actions, key, "left").fillna({"action": "unchanged"})


def merge_issues(table: KeyedTable, issues: DataFrame) -> DataFrame:
    """Upsert parsed issues and return the full table with each row's merge action."""
    existing = table.read()
    incoming = to_issue_merge_schema(documents.get_latest_issues(issues))
    upserted = table.upsert(incoming, ["fetched_at"])
    return _with_merge_actions(table, existing, upserted, _ISSUE_VALUE_COLUMNS)


def _find_deleted_comments(
    existing: DataFrame, threads: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return stored comments missing from the crawl despite a later fetch of their thread."""
    thread_fetches = threads.select(
        "repo", "file_name", F.col("fetched_at").alias("visited_at")
    )
    file_name = render_template(THREAD_FILE, number=padded_key("number"))
    with_file_name = existing.withColumn("file_name", file_name)
    return (
        lookup_join(
            with_file_name.filter(~F.col("is_vanished")),
            thread_fetches,
            ["repo", "file_name"],
        )
        .filter(F.col("visited_at") > F.col("fetched_at"))
        .join(incoming, "comment_id", "left_anti")
        .withColumn("is_vanished", F.lit(True))
        .select(*existing.columns)
    )


def merge_comments(table: KeyedTable, files: DataFrame) -> DataFrame:
    """Merge the latest snapshot of each thread and return the full table with merge actions.

    A comment missing from its thread is soft-deleted by setting `is_vanished`. Failed fetches
    are ignored, so they never cause a soft delete.
    """
    existing = table.read()
    valid = parse_payloads(files, "comment").filter(F.isnull("reason"))
    threads = materialize(get_latest_records(valid, ["repo", "file_name"], FETCH_ORDER))
    comments = documents.parse_comments(threads).dropna(subset=["comment_id"])
    incoming = materialize(
        to_comment_merge_schema(documents.get_latest_comments(comments))
    )
    is_stale = [
        incoming.comment_id == existing.comment_id,
        incoming.fetched_at <= existing.fetched_at,
    ]
    upserts = incoming.join(existing, is_stale, "left_anti")
    changes = materialize(
        upserts.unionByName(_find_deleted_comments(existing, threads, incoming))
    )
    table.merge(changes, changes.select("comment_id"))
    merged = _with_merge_actions(table, existing, changes, _COMMENT_VALUE_COLUMNS)
    action = F.when(F.col("is_vanished"), "vanished").otherwise(F.col("action"))
    return merged.select("comment_id", *_COMMENT_VALUE_COLUMNS, action.alias("action"))


def merge_issue_crawl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the saved issue documents into the stored issues, and report inserts and updates."""
    tracker = Tracker(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.keyed_table("merged_issues", ISSUE_KEY)
    if not table.exists():
        table.replace(to_issue_merge_schema(tracker.issues()))
    valid, rejected = split_error_payloads(
        documents.parse_issues(tracker.read("issue_files"))
    )
    fetch_key = ["repo", "file_name", *FETCH_ORDER]
    quarantine = warehouse.keyed_table("quarantine/merged_issues", fetch_key)
    merged, _ = run_in_parallel(
        lambda: merge_issues(table, valid), lambda: quarantine.upsert(rejected)
    )
    return merged


def merge_comment_crawl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge saved threads into the stored comments, and report inserts, updates and deletions."""
    tracker = Tracker(spark, data_dir)
    table = Warehouse(spark, out_dir).keyed_table("merged_comments", ["comment_id"])
    if not table.exists():
        table.replace(to_comment_merge_schema(tracker.comments()))
    return merge_comments(table, tracker.read("comment_files"))
