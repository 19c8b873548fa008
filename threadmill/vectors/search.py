"""Exact nearest-neighbor vector search for saved search requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.vectors import is_searchable
from threadmill.operators.joins import lookup_join
from threadmill.operators.ranking import top_n
from threadmill.operators.similarity import LEAST_SCORE, SCORE_DECIMALS, Match, search
from threadmill.records import filter_open
from threadmill.schemas import ISSUE_KEY
from threadmill.scratch import materialize
from threadmill.sources.tracker import Tracker

# A request that specifies a subject only matches entries with exactly that subject.
SUBJECT_FILTER = ("wanted_subject", "subject")

_CANDIDATE_OVERSAMPLING_FACTOR = 20


def get_valid_search_requests(tracker: Tracker) -> DataFrame:
    """Return `request_id`, `wanted_subject` and `vector` for requests with a searchable vector."""
    requests = tracker.read("search_requests").filter(is_searchable("vector"))
    return requests.selectExpr("request_id", "subject AS wanted_subject", "vector")


def get_searchable_entries(tracker: Tracker) -> DataFrame:
    """Return the `issue_vectors` entries with a searchable vector."""
    return tracker.read("issue_vectors").filter(is_searchable("vector"))


def find_nearest_entries(
    requests: DataFrame, entries: DataFrame, k: int, by_subject: bool = False
) -> DataFrame:
    """Return the `k` nearest entries per request, pre-filtering by subject if `by_subject`."""
    match = Match(
        "request_id", ["entry_id"], k, same=SUBJECT_FILTER if by_subject else None
    )
    entries = entries.select("entry_id", "issue_id", "text", "subject", "vector")
    hits = search(requests, entries, match)
    return hits.select(
        "request_id", "rank", "entry_id", "issue_id", "score", "text", "subject"
    )


def search_vectors(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Find the nearest entries for each saved search, regardless of subject."""
    tracker = Tracker(spark, data_dir)
    return find_nearest_entries(
        get_valid_search_requests(tracker), get_searchable_entries(tracker), k
    )


def search_vectors_filtered(
    spark: SparkSession, data_dir: str, k: int = 2
) -> DataFrame:
    """Find the nearest entries for each saved search, pre-filtered by the requested subject."""
    tracker = Tracker(spark, data_dir)
    return find_nearest_entries(
        get_valid_search_requests(tracker),
        get_searchable_entries(tracker),
        k,
        by_subject=True,
    )


def search_open_issues_with_context(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Find the open issues nearest to each saved search, with their labels and author's company.

    Issues with multiple entries are deduplicated, keeping the highest score. Vectors are scored
    without a shuffle, so they cannot be pre-filtered by issue state. The first pass therefore finds
    a score threshold that `k` open issues meet, and the second retrieves all entries that meet it.
    """
    tracker = Tracker(spark, data_dir)
    requests = get_valid_search_requests(tracker).drop("wanted_subject")
    vectors = get_searchable_entries(tracker).select("issue_id", "vector")
    open_issues = filter_open(tracker.issues())
    # Issues with the same issue_id have identical scores, so only the first k can be in the top k.
    issue_keys = materialize(
        top_n(open_issues, ["issue_id"], ISSUE_KEY, k).select("issue_id", *ISSUE_KEY)
    )

    def find_top_open_issues(match: Match) -> DataFrame:
        hits = search(requests, vectors, match).join(issue_keys, "issue_id")
        return top_n(
            hits,
            ["request_id"],
            [F.round("score", SCORE_DECIMALS).desc(), *ISSUE_KEY],
            k,
        )

    match_by_issue = partial(Match, "request_id", ["issue_id"], repeated_entries=True)
    kth_hits = find_top_open_issues(
        match_by_issue(k=_CANDIDATE_OVERSAMPLING_FACTOR * k)
    ).filter(F.col("rank") == k)
    request_thresholds = requests.join(kth_hits, "request_id", "left").fillna(
        -1.0, "score"
    )
    (min_score,) = request_thresholds.agg(
        F.coalesce(F.min("score"), F.lit(1.0)) - LEAST_SCORE
    ).first()
    hits = find_top_open_issues(match_by_issue(min_score=min_score)).join(
        open_issues, ISSUE_KEY
    )
    companies = tracker.profiles().selectExpr("login AS issue_user_login", "company")
    return lookup_join(hits, companies, ["issue_user_login"], "left").select(
        "request_id",
        "rank",
        *ISSUE_KEY,
        "score",
        "title",
        "label_names",
        "n_comments",
        "company"
    )
