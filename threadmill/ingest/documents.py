"""Parse payloads into flat, typed records.

Records keep the `repo`, `fetch_id` and `fetched_at` of their source file. Invalid rows are retained
with a `reason` for `split_error_payloads`. Payloads are either fully parsed on read, or parsed into
summaries on read and fully parsed only if they are selected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.functions.json_text import (
    parse_json,
    strict_fields,
    with_strict_strings,
)
from threadmill.ingest.payloads import (
    filter_valid_rows,
    parse_payloads,
    parse_payload_fields,
)
from threadmill.operators.ranking import get_latest_records
from threadmill.operators.shaping import coerce_types, quoted, with_column_no_pushdown
from threadmill.records import build_comment_records, build_issue_records
from threadmill.schemas import COMMENT_JSON, FETCH_ORDER, ISSUE_KEY, LABEL_JSON

_TIMESTAMP_FIELDS = "created_at timestamp, updated_at timestamp"
_ISSUE_SUMMARY_JSON = "number bigint, title variant, user struct<login variant>"


def _flatten_document(parsed: DataFrame) -> DataFrame:
    """Flatten the `document` struct into top-level columns.

    Field type checks are applied outside the generator so that Spark can use codegen for them.
    """
    schema = parsed.schema["document"].dataType
    flattened = with_column_no_pushdown(parsed, "fields", F.col("document")).select(
        "*", "fields.*"
    )
    return flattened.withColumns(strict_fields(F.col("fields"), schema)).drop(
        "document", "fields"
    )


def parse_issues(files: DataFrame) -> DataFrame:
    """Parse each issue file into one row."""
    labels = F.transform(
        "labels", lambda label: parse_json(F.to_json(label), LABEL_JSON)
    )
    label_schema = StructType.fromDDL(LABEL_JSON)
    labels = F.transform(labels, lambda label: with_strict_strings(label, label_schema))
    documents = _flatten_document(parse_payloads(files, "issue")).withColumn(
        "labels", labels
    )
    return build_issue_records(
        coerce_types(documents, f"{_TIMESTAMP_FIELDS}, closed_at timestamp")
    )


def parse_issue_summaries(files: DataFrame) -> DataFrame:
    """Parse only `number`, `title` and `issue_user_login`, returning one row per issue file.

    Valid rows keep their raw payload in `json`, which is much cheaper to store and shuffle than the
    fully parsed columns.
    """
    summaries = _flatten_document(
        parse_payload_fields(files, "issue", _ISSUE_SUMMARY_JSON)
    )
    is_valid = F.isnull("reason")
    return summaries.withColumns(
        {
            "issue_user_login": F.col("user.login"),
            "json": F.when(is_valid, F.col("payload")),
            "payload": F.when(~is_valid, F.col("payload")),
        }
    ).drop("user")


def expand_issue_summaries(summaries: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse valid summaries into full issue records, with their `extra_columns` placed last."""
    raw = summaries.selectExpr(
        "fetch_id", "repo", "fetched_at", "json AS payload", *extra_columns
    )
    issues = filter_valid_rows(parse_issues(raw))
    return issues.selectExpr(
        *map(quoted, issues.drop(*extra_columns).columns), *extra_columns
    )


def parse_comments(threads: DataFrame, keep_json: bool = False) -> DataFrame:
    """Explode `parse_payloads` output into one row per comment (with `position`) or invalid file.

    A comment missing an id or issue number is invalid and keeps its raw JSON in `payload`.
    With `keep_json`, every comment keeps its raw JSON in `json`.
    """
    exploded = (
        threads.select("*", F.posexplode_outer("document").alias("position", "json"))
        .filter(F.isnotnull("position") | F.isnotnull("reason"))
        .drop("document")
    )
    documents = _flatten_document(
        with_column_no_pushdown(exploded, "document", parse_json("json", COMMENT_JSON))
    )
    error_code = F.when(F.isnull("comment_id"), "no_id").when(
        F.isnull("number"), "bad_url"
    )
    error_columns = {
        "reason": F.coalesce("reason", error_code),
        "payload": F.coalesce("payload", F.when(error_code.isNotNull(), F.col("json"))),
    }
    comments = build_comment_records(
        coerce_types(documents, _TIMESTAMP_FIELDS)
    ).withColumns(error_columns)
    return comments if keep_json else comments.drop("json")


def parse_profiles(files: DataFrame) -> DataFrame:
    """Parse each profile file into one row. The login comes from the payload, not the file name."""
    return _flatten_document(parse_payloads(files, "profile"))


def get_latest_issues(issues: DataFrame) -> DataFrame:
    """Deduplicate issues, keeping the most recently fetched record for each."""
    return get_latest_records(issues, ISSUE_KEY, FETCH_ORDER)


def get_latest_comments(comments: DataFrame) -> DataFrame:
    """Deduplicate comments, keeping the last occurrence in the latest file that contains each."""
    return get_latest_records(
        comments, ["comment_id"], [*FETCH_ORDER, "position"]
    ).drop("position")


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles by login, keeping the most recently fetched record across all repos."""
    return get_latest_records(profiles.drop("repo"), ["login"], FETCH_ORDER)
