"""Approximate aggregations using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.people import BOTS, is_listed_bot
from threadmill.functions.times import seconds_between, utc_date
from threadmill.operators.joins import lookup_join
from threadmill.reports.people import filter_human_comments
from threadmill.schemas import ISSUE_KEY
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse

# Placeholder keys for rows that aggregate over all repos or all years.
ALL_REPOS = "*"
ALL_YEARS = "all"

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# A frequent-items sketch tracking m accounts has a count error below 3 / m of the total row count.
_TRACKED_PER_SHARE = 20
_MERGE_GROUPS = 256


def combine_commenter_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct commenters over a cube of repo and period."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.cube("repo", "period")
        .agg(estimate.alias("n_commenters"))
        .fillna({"repo": ALL_REPOS, "period": ALL_YEARS})
    )


def approx_active_commenters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bots: Sequence[str] = BOTS,
) -> DataFrame:
    """Write a HyperLogLog sketch of commenters per repo and year, and estimate distinct counts.

    The sketches ignore duplicates, so comment snapshots do not need to be deduplicated first.
    """
    year = F.format_string("%04d", "year")
    sketches = (
        filter_human_comments(Tracker(spark, data_dir).comment_fetches(), bots)
        .groupBy("repo", F.year(utc_date("comment_created_at")).alias("year"))
        .agg(F.hll_sketch_agg("login", _REGISTER_BITS).alias("sketch"))
        .select("repo", year.alias("period"), "sketch")
    )
    stored_sketches = (
        Warehouse(spark, out_dir).table("commenter_sketches").replace(sketches)
    )
    return combine_commenter_sketches(stored_sketches)


def approx_comment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the seconds from issue creation to comment, per repo and overall."""
    tracker = Tracker(spark, data_dir)
    issues = tracker.issues().select(*ISSUE_KEY, "issue_created_at")
    quantiles = F.percentile_approx("delay", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        lookup_join(tracker.comments(), issues, ISSUE_KEY)
        .select(
            "repo",
            seconds_between("issue_created_at", "comment_created_at").alias("delay"),
        )
        .filter("delay >= 0")
        .rollup("repo")
        .agg(F.count("*").alias("n_delays"), quantiles.alias("p"))
        .selectExpr("repo", "n_delays", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
        .fillna({"repo": ALL_REPOS})
    )


def approx_heavy_commenters(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.002,
    bots: Sequence[str] = BOTS,
) -> DataFrame:
    """Find heavy-hitter accounts across all comment rows, in a single pass with bounded memory.

    Every account with at least `min_share` of the rows is reported, and none with less than half
    that share. Partial sketches are merged in groups first, so no task has to merge them all.
    """
    max_tracked = round(_TRACKED_PER_SHARE / min_share)
    logins = (
        Tracker(spark, data_dir).read("issue_comments").select("author.login").dropna()
    )
    logins = logins.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
    partial_sketches = logins.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(login, {max_tracked}) AS sketch"),
        F.count("*").alias("n"),
    )
    merged_sketch = partial_sketches.groupBy(F.lit(ALL_REPOS)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("n").alias("n"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {round(2 / min_share)})")
    return (
        merged_sketch.select(F.inline(top_k).alias("login", "n_rows"), "n")
        .filter(F.col("n_rows") >= 0.75 * min_share * F.col("n"))
        .select("login", "n_rows", is_listed_bot("login", bots).alias("is_listed"))
    )
