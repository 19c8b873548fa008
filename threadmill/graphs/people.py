"""The participant interaction graph, with edges from commenters to issue authors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.people import BOTS, is_maintainer, is_person
from threadmill.operators.communities import find_communities
from threadmill.operators.joins import lookup_join
from threadmill.operators.page_rank import page_rank
from threadmill.operators.paths import find_nearest_sources
from threadmill.operators.ranking import top_n
from threadmill.schemas import ISSUE_KEY
from threadmill.scratch import materialize
from threadmill.sources.tracker import Tracker


def build_comment_edges(tracker: Tracker, bots: Sequence[str] = BOTS) -> DataFrame:
    """Build one edge per comment, from commenter (`src`) to issue author (`dst`), with `repo`.

    Self-loops, bots and deleted accounts are excluded.
    """
    comments = tracker.comments().selectExpr(*ISSUE_KEY, "comment_user_login AS src")
    issues = tracker.issues().selectExpr(*ISSUE_KEY, "issue_user_login AS dst")
    edges = lookup_join(comments, issues, ISSUE_KEY).filter("src != dst").drop("number")
    return edges.filter(is_person("src", bots) & is_person("dst", bots))


def _build_bidirectional_edges(tracker: Tracker, bots: Sequence[str]) -> DataFrame:
    """Build each repo's comment edges in both directions, with the comment count as `weight`."""
    edges = build_comment_edges(tracker, bots).selectExpr(
        "repo", "stack(2, src, dst, dst, src) AS (src, dst)"
    )
    return materialize(
        edges.groupBy("repo", "src", "dst").agg(F.count("*").alias("weight"))
    )


def participant_influence(
    spark: SparkSession,
    data_dir: str,
    iterations: int = 20,
    damping: float = 0.85,
    bots: Sequence[str] = BOTS,
) -> DataFrame:
    """Score participants by PageRank over commenter-to-author edges weighted by comment count."""
    edges = build_comment_edges(Tracker(spark, data_dir), bots).groupBy("src", "dst")
    scores = page_rank(edges.agg(F.count("*").alias("weight")), iterations, damping)
    return scores.withColumnRenamed("node", "login")


def maintainer_distance(
    spark: SparkSession, data_dir: str, bots: Sequence[str] = BOTS
) -> DataFrame:
    """Compute the number of hops from each participant to the nearest maintainer, per repo."""
    tracker = Tracker(spark, data_dir)
    edges = _build_bidirectional_edges(tracker, bots).toDF(
        "scope", "node", "neighbour", "weight"
    )
    nodes = edges.select("scope", "node").distinct()
    maintainer_issues = tracker.issues().filter(is_maintainer("author_association"))
    maintainer_comments = tracker.comments().filter(
        is_maintainer("comment_author_association")
    )
    maintainers = (
        maintainer_issues.select("repo", "issue_user_login")
        .union(maintainer_comments.select("repo", "comment_user_login"))
        .toDF("scope", "node")
        .distinct()
    )
    distances = nodes.join(
        find_nearest_sources(edges, maintainers), ["scope", "node"], "left"
    )
    return distances.toDF("repo", "login", "hops", "nearest")


def participant_communities(
    spark: SparkSession, data_dir: str, bots: Sequence[str] = BOTS
) -> DataFrame:
    """Detect participant communities across repos, each labelled with its lowest login.

    Each participant's initial community is the repo where they have the most interactions.
    """
    edges = _build_bidirectional_edges(Tracker(spark, data_dir), bots)
    repo_weights = edges.groupBy("src", "repo").agg(F.sum("weight").alias("weight"))
    primary_repos = top_n(repo_weights, ["src"], [F.desc("weight"), "repo"], 1)
    initial_assignments = primary_repos.selectExpr("src AS node", "repo AS community")
    assignments = materialize(find_communities(edges.drop("repo"), initial_assignments))
    community_stats = assignments.groupBy("community").agg(
        F.min("node").alias("lowest"), F.count("*").alias("community_size")
    )
    return lookup_join(assignments, community_stats, ["community"]).selectExpr(
        "node AS login", "lowest AS community", "community_size"
    )
