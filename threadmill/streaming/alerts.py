"""Alerts for saved searches."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.vectors import is_searchable
from threadmill.operators.similarity import Match, search
from threadmill.streaming.runner import StreamJob
from threadmill.vectors.search import SUBJECT_FILTER, get_valid_search_requests


def stream_search_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Emit an alert when a new vector meets a saved search's subject filter and `min_score`."""
    job = StreamJob(spark, data_dir, out_dir, "search_alerts")
    requests = get_valid_search_requests(job.tracker)
    alerts = job.table("alerts")
    match = Match("request_id", ["entry_id"], min_score=min_score, same=SUBJECT_FILTER)

    def write_alerts(entries: DataFrame, batch_id: int) -> None:
        hits = search(requests, entries, match)
        alerts.append(
            hits.select("request_id", "entry_id", "issue_id", "repo", "score"), batch_id
        )

    entries = job.stream("issue_vectors").filter(is_searchable("vector"))
    job.catch_up(
        entries.select("entry_id", "issue_id", "repo", "subject", "vector"),
        write_alerts,
    )
    return alerts.read()
