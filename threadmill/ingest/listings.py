"""Parse the paginated listings of open issues that seed a crawl.

A crawl's listing consists of pages 1, 2, ... up to the first one that is missing or has no entries.
Pages after that cutoff are ignored, since the contents of the gap are unknown.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.json_text import (
    array_elements,
    is_json,
    string_or_null,
    parse_json,
)
from threadmill.functions.people import BOTS
from threadmill.functions.totals import total
from threadmill.operators.joins import lookup_join
from threadmill.operators.ranking import get_latest_records
from threadmill.operators.shaping import with_column_no_pushdown
from threadmill.records import exclude_bots, filter_open
from threadmill.schemas import FETCH_ORDER, ISSUE_KEY, LISTING_ENTRY_JSON
from threadmill.scratch import materialize
from threadmill.sources.tracker import Tracker

_CRAWL_KEY = ["repo", "crawl_id"]


def _validate_latest_pages(responses: DataFrame) -> DataFrame:
    """Return the latest response for each page, with its entry count and `fault`, if any."""
    with_counts = responses.withColumn(
        "n_entries", F.when(is_json("payload"), F.json_array_length("payload"))
    )
    fault = (
        F.when(F.col("http_status") != 200, "failed")
        .when(F.col("n_entries") == 0, "end")
        .when(F.isnull("n_entries"), "malformed")
    )
    pages = get_latest_records(
        with_counts.withColumn("fault", fault), [*_CRAWL_KEY, "page"], FETCH_ORDER
    )
    return materialize(
        pages.select(*_CRAWL_KEY, "page", "fetch_id", "n_entries", "fault")
    )


def _find_crawl_cutoffs(pages: DataFrame) -> DataFrame:
    """Return each crawl's `stop_page` and `stop_reason`.

    The first missing page is either page 1 or directly follows a fetched page, so only those
    page numbers need to be checked for gaps.
    """
    page = F.col("page").cast("bigint")
    has_response = F.col("stop_page") == page
    reason = F.when(
        F.bool_or(has_response), F.max(F.when(has_response, F.col("fault")))
    )
    return (
        pages.withColumn("stop_page", F.explode(F.array(F.lit(1), page, page + 1)))
        .filter("stop_page >= 1")
        .groupBy(*_CRAWL_KEY, "stop_page")
        .agg(reason.otherwise("missing").alias("stop_reason"))
        .filter(F.isnotnull("stop_reason"))
        .groupBy(*_CRAWL_KEY)
        .agg(
            F.min("stop_page").cast("int").alias("stop_page"),
            F.min_by("stop_reason", "stop_page").alias("stop_reason"),
        )
    )


def _pages_with_cutoffs(responses: DataFrame) -> DataFrame:
    pages = _validate_latest_pages(responses)
    is_listed = (F.col("page") >= 1) & (F.col("page") < F.col("stop_page"))
    return lookup_join(pages, _find_crawl_cutoffs(pages), _CRAWL_KEY).withColumn(
        "is_listed", is_listed
    )


def listing_entries(responses: DataFrame) -> DataFrame:
    """Return one row per entry in each crawl's listing.

    Pull requests are identified by the presence of the `pull_request` key, even with a null
    value. Parsing with a schema cannot distinguish a null value from a missing key.
    """
    listed_pages = _pages_with_cutoffs(responses).filter("is_listed")
    element = F.posexplode(array_elements("payload")).alias("pos", "element")
    elements = responses.join(listed_pages, "fetch_id", "left_semi").select(
        *_CRAWL_KEY, "page", element
    )
    has_pull_request_key = F.array_contains(
        F.json_object_keys("element"), "pull_request"
    )
    return with_column_no_pushdown(
        elements, "entry", parse_json("element", LISTING_ENTRY_JSON)
    ).select(
        *_CRAWL_KEY,
        "page",
        "pos",
        "entry.number",
        string_or_null(F.col("entry.state")).alias("state"),
        string_or_null(F.col("entry.title")).alias("title"),
        string_or_null(F.col("entry.user.login")).alias("login"),
        has_pull_request_key.eqNullSafe(True).alias("is_pull_request"),
    )


def exclude_pull_requests(entries: DataFrame) -> DataFrame:
    """Keep the listing entries that are issues."""
    return entries.filter(~F.col("is_pull_request"))


def listed_issues(responses: DataFrame, bots: Sequence[str] = BOTS) -> DataFrame:
    """Return the keys of the open issues in each repo's latest crawl, excluding bot authors."""
    latest_crawls = materialize(
        get_latest_records(responses, ["repo"], ["fetched_at", "crawl_id"]).select(
            *_CRAWL_KEY
        )
    )
    entries = listing_entries(
        lookup_join(responses, latest_crawls, _CRAWL_KEY, "left_semi")
    )
    issues = exclude_bots(filter_open(exclude_pull_requests(entries)), "login", bots)
    return issues.select(*ISSUE_KEY).dropna().distinct()


def listing_cutoffs(responses: DataFrame) -> DataFrame:
    """Return each crawl's cutoff page and reason, with entry counts before and after the cutoff."""
    is_lost = F.isnull("fault") & (F.col("page") > F.col("stop_page"))
    return (
        _pages_with_cutoffs(responses)
        .groupBy(*_CRAWL_KEY, "stop_page", "stop_reason")
        .agg(
            total(F.when(F.col("is_listed"), F.col("n_entries"))).alias("n_listed"),
            total(F.when(is_lost, F.col("n_entries"))).alias("n_lost"),
        )
        .withColumn(
            "is_complete", (F.col("stop_reason") == "end") & (F.col("n_lost") == 0)
        )
    )


def scan_issue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of every crawl's listing, flagging pull requests."""
    return listing_entries(Tracker(spark, data_dir).read("listing_pages"))


def listing_cutoff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each crawl's listing is complete, and how many entries were dropped."""
    return listing_cutoffs(Tracker(spark, data_dir).read("listing_pages"))
