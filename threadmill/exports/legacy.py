"""Import issue, comment and user exports in the legacy CSV format.

These files start with an unnamed index column, have dots and +/- signs in their headers, store
lists as Python reprs, and format integers like `3.0` in columns that contain nulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.operators.joins import lookup_join
from threadmill.operators.shaping import coerce_types, quoted, with_column_no_pushdown
from threadmill.schemas import COMMENT_REACTIONS, ISSUE_REACTIONS
from threadmill.scratch import materialize, scratch_path
from threadmill.sources.csv_files import CSV_DIALECT
from threadmill.sources.filesystem import (
    copy_to_visible,
    limit_listing_parallelism,
    glob_names,
)
from threadmill.sources.table import Table

# Data types of the non-string columns.
_COLUMN_TYPES = {
    **dict.fromkeys(("id", "number", "n_comments", "followers"), "bigint"),
    **dict.fromkeys((*ISSUE_REACTIONS, *COMMENT_REACTIONS), "bigint"),
    **dict.fromkeys(("issue_created_at", "issue_updated_at", "closed_at"), "timestamp"),
    **dict.fromkeys(("comment_created_at", "comment_updated_at"), "timestamp"),
    **dict.fromkeys(("location_lat", "location_lon"), "double"),
    "locked": "boolean",
}

_COPY_NAME = "visible-copy"
_FIELD = r'((?:"[^"]*")+\r?|[^,]*),'
# In a CRLF file, an unquoted last field is read with its trailing CR.
_BARE_FIELD_AND_CR = r'\A([^",\r\n]*)\r\z'
_QUOTED_ITEM = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_ESCAPE_OR_RUN = r"\\x\p{XDigit}{2}|\\u\p{XDigit}{4}|\\U\p{XDigit}{8}|\\.|[^\\]+"


def _unescape_token(token: Column) -> Column:
    code_point = F.unhex(F.lpad(F.substr(token, F.lit(3)), 8, "0"))
    return (
        F.when(~token.startswith("\\"), token)
        .when(
            F.length(token) == 2,
            F.translate(F.substr(token, F.lit(2)), "nrt", "\n\r\t"),
        )
        .when(token.rlike(r"(?i)\\ud[89a-f]"), "\N{REPLACEMENT CHARACTER}")
        .otherwise(F.decode(code_point, "UTF-32"))
    )


def parse_printed_list(text: Column | str) -> Column:
    """Parse the Python repr of a list of strings, such as `['a', "won't do"]`."""

    def parse_string_literal(literal: Column) -> Column:
        unquoted = F.substr(literal, F.lit(2), F.length(literal) - 2)
        tokens = F.regexp_extract_all(unquoted, F.lit(_ESCAPE_OR_RUN), 0)
        return F.array_join(F.transform(tokens, _unescape_token), "")

    return F.transform(
        F.regexp_extract_all(text, F.lit(_QUOTED_ITEM), 0), parse_string_literal
    )


def _column_name(header: Column) -> Column:
    for symbol, replacement in {"+1": "plus_one", "-1": "minus_one", ".": "_"}.items():
        header = F.replace(header, F.lit(symbol), F.lit(replacement))
    return F.btrim(header, F.lit('"\r'))


def _prepare_readable_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return input paths for the glob pattern, copying hidden files so Spark can read them.

    Spark skips files whose names start with `.` or `_`, and repo names can start with either.
    """
    paths = [pattern] if any(glob_names(spark, pattern)) else []
    parent_dir, _, file_pattern = pattern.rpartition("/")
    if file_pattern.startswith("*"):
        staging_dir = scratch_path(spark, "hidden")
        paths += copy_to_visible(
            spark, f"{parent_dir}/[._]{file_pattern}", staging_dir, _COPY_NAME
        )
    return paths


def _detect_file_layouts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each `file` with its column `names` and whether it uses CRLF line endings."""
    first_lines = (
        spark.read.text(paths, lineSep="\n")
        .filter("_metadata.file_block_start = 0")
        .selectExpr(
            "_metadata.file_path AS file", "value", "monotonically_increasing_id() AS n"
        )
        .groupBy("file")
        .agg(F.min_by("value", "n").alias("line"))
    )
    headers = F.regexp_extract_all(F.concat("line", F.lit(",")), F.lit(_FIELD), 1)
    is_crlf = F.col("line").endswith("\r").alias("is_crlf")
    return first_lines.select(
        "file", F.transform(headers, _column_name).alias("names"), is_crlf
    )


def _read_by_header(
    spark: SparkSession, path: str, headers: Sequence[str] | None
) -> tuple[DataFrame, list[str]]:
    """Read CSV records as strings, resolving columns against each file's header.

    Returns the records, with `path` and `row_index`, and the names of the data columns.
    """
    paths = _prepare_readable_paths(spark, path)
    with limit_listing_parallelism(spark):
        layouts = materialize(_detect_file_layouts(spark, paths))
        default_names = F.expr("min_by(slice(names, 2, size(names)), file)")
        names_expr = (
            F.transform(F.lit(list(headers)), _column_name)
            if headers
            else default_names
        )
        n_columns, columns = layouts.agg(F.max(F.size("names")), names_expr).first()
        raw_schema = ", ".join(f"field_{i} string" for i in range(n_columns or 1))
        records = spark.read.schema(raw_schema).options(**CSV_DIALECT).csv(paths)
    columns = columns or []
    indices = F.expr(
        "transform(wanted, name -> int(array_position(names, name)) - 1) AS places"
    )
    layouts = layouts.withColumn("wanted", F.lit(columns).cast("array<string>")).select(
        "file",
        F.expr(
            f"url_decode(replace(regexp_replace(file, '/{_COPY_NAME}$', ''), '+', '%2B')) path"
        ),
        indices,
        F.expr("IF(is_crlf, size(names) - 1, NULL) AS before_cr"),
    )
    records = records.selectExpr("_metadata.file_path AS file", "array(*) AS fields")
    values = F.expr(f"""transform(places, place -> IF(place = before_cr,
            nullif(regexp_replace(get(fields, place), r'{_BARE_FIELD_AND_CR}', '$1'), ''),
            get(fields, place)))""")
    df = with_column_no_pushdown(
        lookup_join(records, layouts, ["file"]), "values", values
    ).selectExpr(
        "path",
        "fields[0] AS row_index",
        *(f"values[{i}] AS {quoted(name)}" for i, name in enumerate(columns)),
    )
    return df, columns


def import_legacy_export(
    spark: SparkSession,
    path: str,
    quarantine: Table,
    headers: Sequence[str] | None = None,
    key: str = "number",
    repo: Column | None = None,
) -> DataFrame:
    """Read legacy exports into a typed table. Empty fields are null; `NA` and `None` stay strings.

    `headers` selects the columns to read and defaults to those of the first file. Columns are
    resolved against each file's own header, and line endings may be LF or CRLF. Rows with a missing
    or unparseable `key` are written to `quarantine` with their raw values. `repo` is an optional
    expression that derives the `repo` column from the `path` column.
    """
    raw, columns = _read_by_header(spark, path, headers)
    schema = ", ".join(
        f"{quoted(name)} {_COLUMN_TYPES.get(name, 'string')}" for name in columns
    )
    typed = coerce_types(raw.withColumn("as_read", F.struct("*")), schema)
    if "label_names" in columns:
        typed = typed.withColumn("label_names", parse_printed_list("label_names"))
    typed = materialize(
        typed.withColumn("as_read", F.when(F.isnull(key), F.col("as_read")))
    )
    reason = F.lit(f"bad_{key}").alias("reason")
    quarantine.replace(typed.filter(F.isnull(key)).select("as_read.*", reason))
    derived_columns = [] if repo is None else [repo.alias("repo")]
    return typed.filter(F.isnotnull(key)).select(
        *derived_columns, *map(quoted, columns)
    )
