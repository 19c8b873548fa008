"""Separate valid responses from rate-limit errors and corrupt downloads.

The crawler saves every response. Validation depends only on a payload's structure, so an issue
whose text mentions errors is still valid.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions import json_text
from threadmill.functions.times import utc
from threadmill.operators.shaping import union_by_name, with_column_no_pushdown
from threadmill.operators.timelines import split_at
from threadmill.schemas import FETCH_ORDER, ISSUE_JSON, PROFILE_JSON
from threadmill.scratch import PLAIN_ENCODING_OPTIONS, materialize
from threadmill.sources.table import JSON_LINES
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse

# The source table for each kind of saved file.
LANDED_TABLES = {
    "issue": "issue_files",
    "comment": "comment_files",
    "profile": "profile_files",
}

# The full schema of each kind, and the minimal schema needed to validate it. Thread elements are
# first read as strings, so that one malformed element does not fail the whole array.
_DOCUMENT_TYPES = {
    "issue": f"struct<{ISSUE_JSON}>",
    "comment": "array<string>",
    "profile": f"struct<{PROFILE_JSON}>",
}
_VALIDATION_TYPES = {
    "issue": "struct<number bigint>",
    "comment": "array<struct<id bigint>>",
    "profile": "struct<login variant>",
}

# Columns that identify a record's source, and the additional columns kept for quarantined rows.
_LINEAGE_COLUMNS = ("repo", "fetch_id", "fetched_at", "position")
_DIAGNOSTIC_COLUMNS = ("kind", "file_name", "payload", "reason", "message", "status")


def _matches_schema(kind: str, document: Column) -> Column:
    if kind == "issue":
        return document["number"].isNotNull()
    if kind == "comment":
        return json_text.starts_with_array("payload")
    return json_text.string_or_null(document["login"]).isNotNull()


def _parse_and_validate(files: DataFrame, kind: str, document_type: str) -> DataFrame:
    document = json_text.get_parsed_value(F.col("_attempt"))
    error = json_text.parse_json("payload", "message variant, status string")
    message = json_text.string_or_null(error["message"])
    schema_reason = (
        F.when(_matches_schema(kind, document), None)
        .when(message.isNotNull(), "error_body")
        .otherwise("wrong_shape")
    )
    reason = (
        F.when(
            json_text.is_valid_json_result(F.col("_attempt"), "payload"), schema_reason
        )
        .when(json_text.is_blank("payload"), "empty")
        .otherwise("malformed")
    )
    is_error = F.col("reason") == "error_body"
    result_columns = {
        "message": F.when(is_error, message),
        "status": F.when(is_error, error["status"]),
        "document": F.when(F.isnull("reason"), document),
    }
    return (
        with_column_no_pushdown(
            files, "_attempt", json_text.try_parse_envelope("payload", document_type)
        )
        .withColumns({"kind": F.lit(kind), "reason": reason})
        .withColumns(result_columns)
        .drop("_attempt")
    )


def validate_payloads(files: DataFrame, kind: str) -> DataFrame:
    """Add `kind`, a rejection `reason` (null if valid), and any error's `message` and `status`.

    A valid issue is an object with an integer `number`, a valid thread is any array, and a valid
    profile is an object with a string `login`. Supports batch and streaming DataFrames.
    """
    return _parse_and_validate(files, kind, _VALIDATION_TYPES[kind]).drop("document")


def validate_threads(files: DataFrame) -> DataFrame:
    """Validate like `validate_payloads`, extracting valid threads' `comment_ids` in the same pass.

    Only threads that contain a non-object element are parsed again, one element at a time.
    """
    elements = json_text.array_elements("payload")
    fallback_ids = F.transform(
        elements, lambda element: json_text.parse_json(element, "id bigint")["id"]
    )
    ids = F.when(F.isnull("reason"), F.coalesce("document.id", fallback_ids))
    validated = _parse_and_validate(files, "comment", _VALIDATION_TYPES["comment"])
    return validated.withColumn("comment_ids", ids).drop("document")


def parse_payload_fields(files: DataFrame, kind: str, fields: str) -> DataFrame:
    """Validate like `validate_payloads`, parsing `fields` into `document` in the same pass."""
    return _parse_and_validate(files, kind, f"struct<{fields}>")


def parse_payloads(files: DataFrame, kind: str) -> DataFrame:
    """Validate like `validate_payloads`, parsing valid payloads into `document` in one pass."""
    parsed = _parse_and_validate(files, kind, _DOCUMENT_TYPES[kind])
    return parsed.withColumn("payload", F.when(F.isnotnull("reason"), F.col("payload")))


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Keep the parsed rows with no rejection `reason`, and drop the diagnostic columns."""
    return parsed.filter(F.isnull("reason")).drop(*_DIAGNOSTIC_COLUMNS)


def split_error_payloads(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the rejected rows with their payload and reason, parsing once."""
    parsed = materialize(parsed, **PLAIN_ENCODING_OPTIONS)
    quarantine_columns = [
        name
        for name in parsed.columns
        if name in (*_LINEAGE_COLUMNS, *_DIAGNOSTIC_COLUMNS)
    ]
    return filter_valid_rows(parsed), parsed.filter(F.isnotnull("reason")).select(
        *quarantine_columns
    )


def validate_landed_files(tracker: Tracker) -> DataFrame:
    """Apply `validate_payloads` to all three kinds of file and union the results."""
    return union_by_name(
        validate_payloads(tracker.read(table), kind)
        for kind, table in LANDED_TABLES.items()
    )


def quarantine_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Partition all saved files into `good` and `quarantine` in one pass; return rejected rows."""
    verdict = F.when(F.isnull("reason"), "good").otherwise("quarantine")
    validated = validate_landed_files(Tracker(spark, data_dir)).withColumn(
        "verdict", verdict
    )
    table = Warehouse(spark, out_dir).table(
        "checked_payloads", partition_by=["verdict"]
    )
    rejected = table.replace(validated).filter("verdict = 'quarantine'")
    return rejected.select(
        "kind",
        "fetch_id",
        "repo",
        "file_name",
        "fetched_at",
        "reason",
        "message",
        "status",
    )


def upsert_raw_payloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_crawl_from: datetime = utc(2024, 6, 12),
) -> DataFrame:
    """Upsert two crawls in sequence into a JSON table with one document per file name.

    A document is replaced only by a newer valid one, so an error never overwrites a stored
    document and the result is independent of load order.
    """
    key = ["kind", "repo", "file_name"]
    valid = (
        validate_landed_files(Tracker(spark, data_dir))
        .filter(F.isnull("reason"))
        .select(*key, "fetch_id", "fetched_at", "payload")
    )
    table = Warehouse(spark, out_dir).keyed_table("raw_payloads", key, JSON_LINES)
    for crawl in split_at(valid, "fetched_at", second_crawl_from):
        table.upsert(crawl, FETCH_ORDER)
    return table.read()
