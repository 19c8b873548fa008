"""Recommend responders for new issues."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.people import BOTS
from threadmill.functions.times import DAY, seconds_between
from threadmill.learning.classifiers import TRAIN_CUTOFF
from threadmill.operators.joins import lookup_join
from threadmill.operators.ranking import top_n
from threadmill.operators.timelines import sorted_list, split_at
from threadmill.reports.people import filter_human_comments
from threadmill.schemas import ISSUE_KEY
from threadmill.scratch import materialize
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse


def get_first_responses(
    issues: DataFrame, comments: DataFrame, bots: Sequence[str]
) -> DataFrame:
    """Return the first comment time per issue and `login`, excluding bots and the issue author."""
    return (
        lookup_join(filter_human_comments(comments, bots), issues, ISSUE_KEY)
        .filter(~F.col("login").eqNullSafe(F.col("issue_user_login")))
        .groupBy(*ISSUE_KEY, "login")
        .agg(F.min("comment_created_at").alias("answered_at"))
    )


def with_suggested_responders(
    issues: DataFrame, responses: DataFrame, weight: Column, n: int, output_column: str
) -> DataFrame:
    """Add an array of the top `n` logins by total response weight in the issue's repo.

    Each repo keeps one extra candidate, so that `n` remain if the issue author is removed.
    """
    scores = responses.groupBy("repo", "login").agg(F.sum(weight).alias("merit"))
    candidates = (
        top_n(scores, ["repo"], [F.desc("merit"), "login"], n + 1)
        .groupBy("repo")
        .agg(sorted_list("login", ["rank"]).alias(output_column))
    )
    eligible = F.array_except(output_column, F.array("issue_user_login"))
    return lookup_join(issues, candidates, ["repo"], "left").withColumn(
        output_column, F.slice(eligible, 1, n)
    )


def _compute_hit_rates(
    issues: DataFrame, responses: DataFrame
) -> dict[str, float | None]:
    """Return the fraction of answered issues where a recommended login responded, for each list."""

    def is_hit(logins_column: str) -> Column:
        return (
            F.bool_or(F.array_contains(logins_column, F.col("login")))
            .eqNullSafe(True)
            .cast("int")
        )

    hits = (
        lookup_join(responses, issues, ISSUE_KEY)
        .groupBy(*ISSUE_KEY)
        .agg(is_hit("suggested").alias("suggested"), is_hit("busiest").alias("busiest"))
    )
    rates = hits.selectExpr(
        "avg(suggested) AS hit_rate", "avg(busiest) AS baseline_hit_rate"
    )
    return rates.first().asDict()


def recommend_responders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_before: datetime = TRAIN_CUTOFF,
    n: int = 3,
    half_life_days: float = 3 * 365,
    bots: Sequence[str] = BOTS,
) -> DataFrame:
    """For each newer issue, recommend the users who responded to the most issues in its repo.

    Response weights decay exponentially with age. The hit rate is written to `reports/` alongside
    an unweighted baseline, to help tune the half-life for the tracker.
    """
    tracker = Tracker(spark, data_dir)
    issues = tracker.issues().select(*ISSUE_KEY, "issue_user_login", "issue_created_at")
    responses = materialize(get_first_responses(issues, tracker.comments(), bots))
    training, _ = split_at(responses, "answered_at", learn_before)
    _, holdout = split_at(issues, "issue_created_at", learn_before)
    half_lives = seconds_between("answered_at", F.lit(learn_before)) / (
        half_life_days * DAY
    )
    # Decimal sums are order-independent, so the ranking does not depend on the partitioning.
    recency_weight = F.pow(0.5, half_lives).cast("decimal(8, 7)")
    holdout = with_suggested_responders(
        holdout, training, recency_weight, n, "suggested"
    )
    holdout = materialize(
        with_suggested_responders(holdout, training, F.lit(1), n, "busiest")
    )
    Warehouse(spark, out_dir).report(
        "recommend_responders", **_compute_hit_rates(holdout, responses)
    )
    return holdout.select(*ISSUE_KEY, F.posexplode("suggested")).selectExpr(
        *ISSUE_KEY, "pos + 1 AS rank", "col AS login"
    )
