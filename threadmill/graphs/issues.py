"""Graphs of the references between issues, extracted from issue bodies and comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.text import duplicate_target, linked_numbers
from threadmill.functions.totals import zero_if_null
from threadmill.operators.components import connected_components
from threadmill.operators.joins import lookup_join
from threadmill.operators.paths import find_chain_roots
from threadmill.operators.ranking import get_latest_records
from threadmill.records import current_comments, current_issues
from threadmill.schemas import ISSUE_KEY
from threadmill.sources.tracker import Tracker


def _filter_links_from_known_issues(
    links: DataFrame, issue_keys: DataFrame
) -> DataFrame:
    """Keep links from known issues, drop self-links, and flag known targets with `is_known`."""
    outgoing = lookup_join(links.filter("target != number"), issue_keys, ISSUE_KEY)
    targets = issue_keys.selectExpr("repo", "number AS target", "true AS is_known")
    return lookup_join(outgoing, targets, ["repo", "target"], "left").select(
        *links.columns, F.isnotnull("is_known").alias("is_known")
    )


def cross_references(issue_fetches: DataFrame, comment_fetches: DataFrame) -> DataFrame:
    """Count the current bodies and comments with a `#number` link, per source and target issue.

    Links are extracted before the current versions are selected, to avoid shuffling the text.
    """
    issues = issue_fetches.withColumn("targets", linked_numbers("issue_text"))
    comments = comment_fetches.withColumn("targets", linked_numbers("comment_text"))
    target = F.explode("targets").alias("target")
    links = (
        current_issues(issues)
        .select(*ISSUE_KEY, target)
        .unionByName(current_comments(comments).select(*ISSUE_KEY, target))
        .groupBy(*ISSUE_KEY, "target")
        .agg(F.count("*").alias("n_texts"))
    )
    return _filter_links_from_known_issues(
        links, issue_fetches.select(*ISSUE_KEY).distinct()
    )


def issue_cross_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the #number links between issues from their bodies and comments."""
    tracker = Tracker(spark, data_dir)
    return cross_references(tracker.issue_fetches(), tracker.comment_fetches())


def linked_issue_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group issues into connected components of #number links, keyed by lowest issue number."""
    links = issue_cross_references(spark, data_dir).filter("is_known")
    members = connected_components(
        links.selectExpr("repo AS scope", "number AS a", "target AS b")
    )
    members = members.toDF(*ISSUE_KEY, "group_number")
    group_key = ["repo", "group_number"]
    issue_groups = (
        Tracker(spark, data_dir)
        .issue_keys()
        .join(members, ISSUE_KEY, "left")
        .withColumn("group_number", F.coalesce("group_number", "number"))
    )
    return lookup_join(
        issue_groups, members.groupBy(*group_key).count(), group_key, "left"
    ).select(
        *ISSUE_KEY, "group_number", (zero_if_null("count") + 1).alias("group_size")
    )


def duplicate_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve `Duplicate of #N` comments to the root issue, using each issue's latest marker."""
    tracker = Tracker(spark, data_dir)
    order_by = ["comment_created_at", "comment_id"]
    fetches = tracker.comment_fetches().withColumn(
        "target", duplicate_target("comment_text")
    )
    links = current_comments(fetches).select(*ISSUE_KEY, "target", *order_by)
    valid_links = _filter_links_from_known_issues(links, tracker.issue_keys()).filter(
        "is_known"
    )
    parents = get_latest_records(valid_links, ISSUE_KEY, order_by).selectExpr(
        "repo AS scope", "number AS node", "target AS parent"
    )
    return find_chain_roots(parents).selectExpr(
        "scope AS repo",
        "node AS number",
        "parent",
        "root",
        "CAST(depth AS int) AS depth",
        "root IS NULL AS in_cycle",
    )
