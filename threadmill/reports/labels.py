"""Reports on label usage in each repo."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.labels import label_set
from threadmill.functions.people import NULL_GROUP_LABEL
from threadmill.functions.times import micros_between
from threadmill.functions.totals import total
from threadmill.operators.joins import lookup_join
from threadmill.operators.ranking import exact_median
from threadmill.scratch import materialize
from threadmill.sources.tracker import Tracker


def label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize issues, comments, reactions and exact median time to close per repo and label."""
    keys = ["repo", "label"]
    issue_labels = (
        Tracker(spark, data_dir)
        .issues()
        .withColumn("label", F.explode_outer(label_set("label_names")))
        .fillna({"label": NULL_GROUP_LABEL})
    )
    counts = issue_labels.groupBy(*keys).agg(
        F.count("*").alias("n_issues"),
        F.count_if(F.col("state") == "open").alias("n_open"),
        total("n_comments").alias("n_comments"),
        total("issue_reactions_total_count").alias("reactions"),
    )
    closed_issues = issue_labels.filter("state = 'closed'").withColumn(
        "seconds", micros_between("issue_created_at", "closed_at") / 1_000_000
    )
    medians = exact_median(closed_issues, keys, "seconds", row_key="number")
    return counts.join(
        medians.withColumnRenamed("median", "median_close_seconds"), keys, "left"
    )


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and `lift` (observed over expected count) for label pairs.

    Issues are pre-aggregated by label set, so each set's pairs are generated once per repo.
    """
    issues = Tracker(spark, data_dir).issues()
    set_counts = materialize(
        issues.groupBy("repo", label_set("label_names").alias("labels")).count()
    )
    exploded = set_counts.select(
        "*", F.posexplode("labels").alias("position", "label_a")
    )
    remaining_labels = F.slice("labels", F.col("position") + 2, F.array_size("labels"))
    n_issues = F.sum("count")
    pairs = (
        exploded.withColumn("label_b", F.explode(remaining_labels))
        .groupBy("repo", "label_a", "label_b")
        .agg(n_issues.alias("n_both"))
    )
    label_counts = exploded.groupBy("repo", "label_a").agg(n_issues)
    pairs = lookup_join(
        pairs, label_counts.toDF("repo", "label_a", "n_a"), ["repo", "label_a"]
    )
    pairs = lookup_join(
        pairs, label_counts.toDF("repo", "label_b", "n_b"), ["repo", "label_b"]
    )
    pairs = lookup_join(
        pairs, set_counts.groupBy("repo").agg(n_issues.alias("n_issues")), ["repo"]
    )
    lift = (
        F.col("n_both").cast("double") * F.col("n_issues") / F.col("n_a") / F.col("n_b")
    )
    return pairs.select(
        "repo", "label_a", "label_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )
