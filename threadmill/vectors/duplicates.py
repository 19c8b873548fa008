"""Near-duplicate issue detection within a repo, based on vector similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.vectors import vector_digest
from threadmill.operators import simhash
from threadmill.operators.joins import lookup_join
from threadmill.scratch import materialize
from threadmill.session import limit_arrow_batch_size
from threadmill.sources.tracker import Tracker
from threadmill.vectors.search import get_searchable_entries

COPIES_PER_BLOCK = 256


def _expand_to_entry_pairs(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Expand matches between distinct vectors into pairs of entries with those vectors.

    Side a is salted by block to spread large duplicate groups across tasks. It is expanded to
    issues before entries, so an issue inserted many times is never paired with itself.
    """
    block_keys = ["id_a", "block"]
    side_a = members.selectExpr(
        "id AS id_a", "block", "issue_id AS issue_a", "entry_id AS a"
    )
    side_b = members.selectExpr(
        "id AS id_b", "repo", "issue_id AS issue_b", "entry_id AS b"
    )
    # The final joins fan out, so stop Spark from coalescing their small inputs into one partition.
    n_partitions = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        matches.join(side_a.select(*block_keys).distinct(), "id_a")
        .join(side_b, "id_b")
        .repartition(n_partitions, *block_keys)
        .join(side_a.select(*block_keys, "issue_a").distinct(), block_keys)
        .filter("IF(id_a = id_b, issue_a < issue_b, issue_a != issue_b)")
        .join(side_a, [*block_keys, "issue_a"])
    )
    return pairs.selectExpr(
        "least(a, b) AS entry_a",
        "greatest(a, b) AS entry_b",
        "repo",
        "IF(a < b, issue_a, issue_b) AS issue_a",
        "IF(a < b, issue_b, issue_a) AS issue_b",
        "score",
    )


def find_duplicate_entries(
    entries: DataFrame, threshold: float, copies_per_block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Find entry pairs from different issues in a repo with cosine similarity >= `threshold`.

    Identical vectors are deduplicated before the search, using their lowest `entry_id` as `id`.
    """
    limit_arrow_batch_size(entries.sparkSession)
    signatures = materialize(
        entries.select(
            "repo",
            "issue_id",
            "entry_id",
            vector_digest("repo", "vector").alias("digest"),
            simhash.signature("vector").alias("signature"),
        )
    )
    groups = materialize(
        signatures.groupBy("digest").agg(
            F.min("entry_id").alias("id"), F.count("*").alias("n_copies")
        )
    )
    deduplicated = signatures.withColumnRenamed("entry_id", "id").join(
        groups, "id", "left_semi"
    )
    vectors = entries.selectExpr("entry_id AS id", "vector")
    similar_pairs = simhash.find_similar_pairs(deduplicated, vectors, "repo", threshold)
    exact_pairs = groups.filter("n_copies > 1").selectExpr(
        "id AS id_a", "id AS id_b", "1d AS score"
    )
    salt = F.pmod(F.xxhash64("issue_id"), F.ceil(F.col("n_copies") / copies_per_block))
    members = lookup_join(signatures, groups, ["digest"]).withColumn("block", salt)
    return _expand_to_entry_pairs(similar_pairs.unionByName(exact_pairs), members)


def approx_duplicate_issues(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Find likely duplicate issues within each repo by vector similarity."""
    return find_duplicate_entries(
        get_searchable_entries(Tracker(spark, data_dir)), threshold
    )
