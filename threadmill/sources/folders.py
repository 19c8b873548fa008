"""Read directories of saved responses into the same schema as the crawler's tables.

Each file becomes one row, with its full text in `payload`. The payload is left unparsed so that
malformed files can be quarantined with their content. Globs only match directories, so brackets in
file names are literal. As usual in Spark, names that start with `_` or `.` are hidden.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.json_text import starts_with_object, parse_json
from threadmill.functions.keys import number_from_file_name
from threadmill.operators.shaping import create_local_dataframe
from threadmill.sources import filesystem
from threadmill.sources.mounted import scan_mounted

# Fallback HTTP status for a failed response whose saved body does not include one.
UNKNOWN_FAILURE = 0

# In the flat layout, files for the repo OWNER/NAME are stored in OWNER/NAME_issues and so on.
FLAT_SUFFIXES = {
    "issue_files": "_issues",
    "comment_files": "_comments",
    "profile_files": "_users",
}


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the source file's `modified_at` and a `file_id` that identifies the file version."""
    return df.selectExpr(
        "*",
        "_metadata.file_modification_time AS modified_at",
        "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
        " AS file_id",
    )


def _path_segment(index_from_end: int) -> Column:
    """Return a segment of the `path` column: 1 is the file name, 2 its directory, and so on."""
    return F.split_part("path", F.lit("/"), F.lit(-index_from_end))


def extract_repo_from_path(
    suffix: str, index_from_end: int, owner: str | None = None
) -> Column:
    """Extract `OWNER/NAME` from a `path` containing `OWNER/NAME<suffix>`, using `owner` if given."""
    name = F.left(
        _path_segment(index_from_end),
        F.length(_path_segment(index_from_end)) - len(suffix),
    )
    return F.concat_ws(
        "/", F.lit(owner) if owner else _path_segment(index_from_end + 1), name
    )


def _empty_files(files_df: DataFrame) -> DataFrame:
    """Return rows for zero-byte files, which Spark lists but skips when scanning."""
    spark = files_df.sparkSession
    join_key = F.regexp_replace("uri", "^[^/]*/+", "").alias("place")
    scanned_df = files_df.selectExpr("_metadata.file_path AS uri").select(join_key)
    listed_df = filesystem.list_input_files(files_df).select("uri", join_key)
    skipped_df = listed_df.join(scanned_df, "place", "left_anti")
    mtimes = dict(
        filesystem.get_path_and_mtime(spark, row.uri)
        for row in skipped_df.toLocalIterator()
    )
    mtimes_df = create_local_dataframe(
        spark, "path string, ms long", path=list(mtimes), ms=list(mtimes.values())
    )
    return mtimes_df.selectExpr(
        "path",
        "'' AS payload",
        "timestamp_millis(ms) AS modified_at",
        "xxhash64(path, ms) AS file_id",
    )


def _scan_with_spark(spark: SparkSession, dir_pattern: str) -> DataFrame:
    """Like `scan_mounted`, but for a glob pattern on any file system that Spark can read."""
    paths = [dir_pattern] if any(filesystem.glob_names(spark, dir_pattern)) else []
    with filesystem.limit_listing_parallelism(spark):
        files_df = spark.read.format("binaryFile").load(paths)
    payload = F.col("content").cast("string").alias("payload")
    non_empty_df = with_file_metadata(files_df).select(
        "path", payload, "modified_at", "file_id"
    )
    return non_empty_df.unionByName(_empty_files(files_df))


def _scan(spark: SparkSession, dir_pattern: str, repo: Column) -> DataFrame:
    """Read the files in the directories that match a glob pattern."""
    mounted_paths = filesystem.glob_mounted_paths(spark, dir_pattern)
    files_df = (
        scan_mounted(spark, mounted_paths)
        if mounted_paths
        else _scan_with_spark(spark, dir_pattern)
    )
    return files_df.withColumns(
        {
            "fetch_id": F.col("file_id"),
            "repo": repo,
            "file_name": _path_segment(1),
            "fetched_at": F.col("modified_at"),
        }
    )


def scan_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per `OWNER/NAME/FILE` file."""
    return _scan(
        spark, f"{path}/*/*", F.concat_ws("/", _path_segment(3), _path_segment(2))
    )


def scan_flat_files(
    spark: SparkSession, path: str, table: str, owner: str | None = None
) -> DataFrame:
    """Return one row per file of a table in the flat layout, such as `OWNER/NAME_issues/FILE`.

    If `owner` is given, `path` is treated as that owner's directory regardless of its name.
    """
    suffix = FLAT_SUFFIXES[table]
    return _scan(
        spark,
        f"{path}/{'' if owner else '*/'}*{suffix}",
        extract_repo_from_path(suffix, 2, owner),
    )


def scan_listing_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per `OWNER/NAME/crawl_ID/page_N.json` file.

    An error body is treated as a failed response. A misnamed file has a null `crawl_id` or `page`.
    """
    error = parse_json(
        F.when(starts_with_object("payload"), F.col("payload")), "map<string, string>"
    )
    error_status = F.coalesce(error["status"].try_cast("int"), F.lit(UNKNOWN_FAILURE))
    files_df = _scan(
        spark, f"{path}/*/*/*", F.concat_ws("/", _path_segment(4), _path_segment(3))
    )
    return files_df.withColumns(
        {
            "crawl_id": F.substring_index(_path_segment(2), "_", -1).try_cast("bigint"),
            "page": number_from_file_name("file_name").try_cast("int"),
            "http_status": F.when(error["message"].isNotNull(), error_status).otherwise(
                200
            ),
        }
    )
