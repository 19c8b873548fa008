"""CSV readers and writers with lossless round trips."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from threadmill.operators.shaping import quoted
from threadmill.sources.filesystem import limit_listing_parallelism
from threadmill.sources.table import TIMESTAMP_OPTIONS, FileFormat, Table
from threadmill.sources.warehouse import Warehouse

# RFC 4180 quoting. Spark's defaults escape with backslashes, trim whitespace, end a record at any
# line break, and drop a NUL that follows a quote.
CSV_DIALECT = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Null is written as an empty field and the empty string as "". The reader only distinguishes them
# if `nullValue` is non-empty, so use a sentinel that no file contains.
CSV = FileFormat(
    "csv", {**CSV_DIALECT, **TIMESTAMP_OPTIONS}, {"nullValue": uuid.uuid4().hex}
)

# Column limit of Spark's CSV reader.
MAX_COLUMNS = 20_480
ROWS_PER_FILE = 100_000


def _nested_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if not isinstance(field.dataType, AtomicType)]


def _serialize_nested_columns(df: DataFrame) -> DataFrame:
    names = [field.name for field in _nested_fields(df.schema)]
    return df.withColumns(
        {name: F.to_json(quoted(name), TIMESTAMP_OPTIONS) for name in names}
    )


def write_csv(df: DataFrame, warehouse: Warehouse, name: str) -> str:
    """Overwrite the named CSV export and return its output directory.

    Nested columns are serialized as JSON. Each partition gets one file, named in partition order.
    """
    warehouse.table(name, CSV).replace(_serialize_nested_columns(df))
    return warehouse.path(name)


def write_csv_per_repo(
    df: DataFrame, headers: Sequence[str], path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Overwrite the export at `path`, partitioned by `repo`, and return the rows as read back.

    `row_index` must number each repo's rows from 0; file names sort in the same order. `headers`
    names the columns other than `repo`. CSV lines are built manually because Spark's writer
    rejects headers that differ only in case.
    """
    if len(headers) > MAX_COLUMNS:
        raise ValueError(f"an export cannot have more than {MAX_COLUMNS} columns")
    Table(df.sparkSession, path).claim()
    data_df = df.drop("repo")
    line = F.to_csv(F.struct(*data_df.columns), CSV.options)
    header = ",".join(
        '"' + name.replace('"', '""') + '"' if name else "" for name in headers
    )
    header_if_first_row = F.when(F.col("row_index") % rows_per_file == 0, header)
    (
        _serialize_nested_columns(df)
        .select(
            "repo",
            "row_index",
            F.concat_ws("\n", header_if_first_row, line).alias("line"),
        )
        .repartitionByRange("repo", F.expr(f"row_index DIV {rows_per_file}"))
        .sortWithinPartitions("repo", "row_index")
        .drop("row_index")
        .write.partitionBy("repo")
        .options(maxRecordsPerFile=rows_per_file, partitionOverwriteMode="static")
        .mode("overwrite")
        .text(path)
    )
    with limit_listing_parallelism(df.sparkSession):
        return scan_csv(
            df.sparkSession, path, StructType([*data_df.schema, df.schema["repo"]])
        )


def scan_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files in the `write_csv` format using an explicit schema.

    Records can span multiple lines, so each file is read by a single task.
    """
    nested_fields = _nested_fields(schema)
    flat_schema = StructType(
        [
            StructField(field.name, StringType()) if field in nested_fields else field
            for field in schema
        ]
    )
    options = {**CSV.options, **CSV.read_options, "mode": "FAILFAST"}
    df = spark.read.schema(flat_schema).options(**options).csv(paths)
    return df.withColumns(
        {
            field.name: F.from_json(
                quoted(field.name), field.dataType, TIMESTAMP_OPTIONS
            )
            for field in nested_fields
        }
    )
