"""Export all fields of the issue and comment tables as one CSV table per repo.

Every payload field is exported under its dotted path, including fields that are not declared in
any schema here. Fields used by downstream jobs are exported as stored in the built tables.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.json_text import parse_json
from threadmill.ingest import documents
from threadmill.ingest.entities import CORE_COLUMNS
from threadmill.ingest.payloads import filter_valid_rows, parse_payloads
from threadmill.models.chat import ChatModel
from threadmill.models.settings import default_title_model
from threadmill.operators.ranking import with_group_index
from threadmill.schemas import REACTIONS
from threadmill.scratch import materialize_with_metric
from threadmill.sources.csv_files import MAX_COLUMNS, write_csv_per_repo
from threadmill.sources.tracker import Tracker
from threadmill.sources.warehouse import Warehouse
from threadmill.text.titles import with_title_subject

_FIELDS_SCHEMA = "array<struct<path string, is_object boolean, text string>>"


def _prefixed_fields(entity: str) -> dict[str, tuple[str, str]]:
    """Map each entity-prefixed column to its payload path and CSV header."""
    reaction_keys = {"plus_one": "+1", "minus_one": "-1"}
    paths = {
        "user_login": "user.login",
        "created_at": "created_at",
        "updated_at": "updated_at",
        **{
            f"reactions_{name}": f"reactions.{reaction_keys.get(name, name)}"
            for name in REACTIONS
        },
    }
    return {
        f"{entity}_{name}": (path, f"{entity}_{path}") for name, path in paths.items()
    }


def _unprefixed_fields(*names: str) -> dict[str, tuple[str, str]]:
    return {name: (name, name) for name in names}


# Maps each typed column to its (payload path, CSV header).
ISSUE_FIELDS = {
    "issue_id": ("id", "id"),
    **_unprefixed_fields("number", "title", "state", "locked", "author_association"),
    **_unprefixed_fields("comments_url", "html_url", "label_names"),
    "issue_text": ("body", "issue_text"),
    "n_comments": ("comments", "n_comments"),
    **_prefixed_fields("issue"),
    "user_id": ("user.id", "user.id"),
    "milestone_title": ("milestone.title", "milestone.title"),
    "title_subject": ("LLM_title_subject", "LLM_title_subject"),
}
COMMENT_FIELDS = {
    "comment_id": ("id", "id"),
    **_unprefixed_fields("number", "html_url", "author_association"),
    "comment_text": ("body", "comment_text"),
    **_prefixed_fields("comment"),
    "user_id": ("user.id", "user.id"),
}


def _expand_field(field: Column) -> Column:
    """Expand an object field into its child fields; wrap any other field in an array."""

    def entry_to_field(entry: Column) -> Column:
        value_type = F.substring_index(F.schema_of_variant(entry["value"]), "<", 1)
        text = F.when(value_type == "STRING", entry["value"].cast("string"))
        text = text.when(value_type != "VOID", F.to_json(entry["value"]))
        return F.struct(
            F.concat_ws(".", field["path"], entry["key"]), value_type == "OBJECT", text
        )

    entries = F.map_entries(parse_json(field["text"], "map<string, variant>"))
    child_fields = F.transform(entries, entry_to_field).cast(_FIELDS_SCHEMA)
    return F.when(field["is_object"], child_fields).otherwise(F.array(field))


def flatten_json_fields(df: DataFrame) -> DataFrame:
    """Flatten the JSON object in `json` into `paths` and `texts` arrays of its non-null values.

    Nested objects produce dotted paths, and arrays are kept as JSON. Each pass flattens one level.
    """
    root = F.array(F.struct(F.lit(None), F.lit(True), "json")).cast(_FIELDS_SCHEMA)
    df = df.withColumn("fields", root).drop("json")
    n_nested = None
    expanded = F.flatten(F.array_compact(F.transform("fields", _expand_field)))
    while n_nested != 0:
        df, n_nested = materialize_with_metric(
            df.withColumn(
                "fields", F.filter(expanded, lambda field: field["text"].isNotNull())
            ),
            F.count_if(F.array_contains("fields.is_object", True)),
        )
    return df.selectExpr(
        "* EXCEPT (fields)", "fields.path AS paths", "fields.text AS texts"
    )


def export_flattened_records(
    records: DataFrame,
    fields: Mapping[str, tuple[str, str]],
    order_by: Sequence[Column | str],
    path: str,
) -> DataFrame:
    """Write records with their flattened `json` as CSV per repo and read them back.

    Rows are indexed by `order_by`. Returns `repo`, `row_index`, the typed `fields` and
    `filled_headers`.
    """
    flattened = flatten_json_fields(records.select("repo", *fields, "json"))
    is_typed = F.col("path").isin(
        "", *(name for names in fields.values() for name in names)
    )
    paths = (
        flattened.select(F.explode("paths").alias("path")).filter(~is_typed).distinct()
    )
    extra_paths = sorted(
        field_path for (field_path,) in paths.limit(MAX_COLUMNS).collect()
    )
    headers = [*(header for _, header in fields.values()), *extra_paths]
    extra_values = F.transform(
        F.lit(extra_paths).cast("array<string>"),
        lambda field_path: F.get(
            "texts", (F.array_position("paths", field_path) - 1).cast("int")
        ),
    )
    flattened = flattened.withColumn("texts", extra_values).drop("paths")
    df = with_group_index(flattened, ["repo"], order_by, "position").selectExpr(
        "repo",
        "position AS row_index",
        *fields,
        *(f"texts[{i}] AS other_{i}" for i in range(len(extra_paths))),
    )
    exported = write_csv_per_repo(df, ["", *headers], path)
    non_null = (
        F.when(F.isnotnull(name), header)
        for name, header in zip(df.columns[2:], headers)
    )
    filled_headers = F.sort_array(F.array_compact(F.array(*non_null))).alias(
        "filled_headers"
    )
    return exported.select("repo", "row_index", *fields, filled_headers)


def export_issue_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: ChatModel | None = None,
) -> DataFrame:
    """Export all issue fields per repo, including label names and the title subject."""
    warehouse = Warehouse(spark, out_dir)
    files = Tracker(spark, data_dir).read("issue_files")
    parsed = documents.parse_issues(files.withColumn("json", F.col("payload")))
    issues = with_title_subject(
        documents.get_latest_issues(filter_valid_rows(parsed)).withColumnRenamed(
            "issue_user_id", "user_id"
        ),
        model or default_title_model(spark),
        warehouse.table("completions"),
    )
    exported = export_flattened_records(
        issues, ISSUE_FIELDS, ["number"], warehouse.path("csv/issue_details")
    )
    extra_columns = (
        "row_index",
        "html_url",
        "user_id",
        "milestone_title",
        "filled_headers",
    )
    return exported.select(*CORE_COLUMNS["issue"], *extra_columns)


def export_comment_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all comment fields per repo, including each comment's issue number."""
    threads = parse_payloads(Tracker(spark, data_dir).read("comment_files"), "comment")
    parsed = documents.parse_comments(threads, keep_json=True)
    comments = documents.get_latest_comments(
        filter_valid_rows(parsed)
    ).withColumnsRenamed(
        {
            "comment_user_id": "user_id",
            "comment_author_association": "author_association",
        }
    )
    order_by = ["number", F.asc_nulls_last("comment_created_at"), "comment_id"]
    path = Warehouse(spark, out_dir).path("csv/comment_details")
    extra_columns = (
        "row_index",
        "html_url",
        "author_association",
        "user_id",
        "filled_headers",
    )
    exported = export_flattened_records(comments, COMMENT_FIELDS, order_by, path)
    return exported.select(*CORE_COLUMNS["comment"], *extra_columns)
