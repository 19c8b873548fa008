"""Readers for the source tables crawled from an issue tracker."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill import records
from threadmill.operators.shaping import sum_of_hashes
from threadmill.schemas import ISSUE_KEY, TABLE_SCHEMAS
from threadmill.sources import filesystem
from threadmill.sources.folders import (
    FLAT_SUFFIXES,
    scan_flat_files,
    scan_landed_files,
    scan_listing_files,
    with_file_metadata,
)

_FOLDER_SCANS = {
    "listing_pages": scan_listing_files,
    **dict.fromkeys(FLAT_SUFFIXES, scan_landed_files),
}
_IS_MISNAMED = "crawl_id IS NULL OR page IS NULL"


@dataclass(frozen=True)
class Tracker:
    """Reader for a data directory, with optional repo and fetch time filters.

    Each table is stored as `NAME.parquet`. Raw responses can instead be stored as JSON files in a
    `NAME` directory, or in flat directories such as `OWNER/NAME_issues`.
    """

    spark: SparkSession
    data_dir: str
    repos: Sequence[str] | None = None
    fetched_before: datetime | None = None

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self._narrow(name, self._scan_files(name) or self._scan_parquet(name))

    def read_with_origin(self, name: str) -> DataFrame:
        """Read a raw table, adding the `modified_at` and `file_id` of each row's source file."""
        df = self._scan_files(name) or with_file_metadata(self._scan_parquet(name))
        return self._narrow(name, df, "modified_at", "file_id")

    def fingerprint(self, name: str) -> str:
        """Return a hash that changes when a file in the table is added, removed or rewritten."""
        files = self.read_with_origin(name).select("file_id").distinct()
        return str(files.agg(sum_of_hashes("file_id")).first()[0])

    def misnamed_listings(self) -> DataFrame | None:
        """Return listing files whose path lacks a crawl ID or page, or None for Parquet input."""
        files = self._scan_files("listing_pages")
        return files and files.filter(_IS_MISNAMED).select(
            "repo", "path", "fetched_at", "payload"
        )

    def _scan_parquet(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def _scan_files(self, name: str) -> DataFrame | None:
        table_dir = f"{self.data_dir}/{name}"
        if name in _FOLDER_SCANS and filesystem.exists(self.spark, table_dir):
            return _FOLDER_SCANS[name](self.spark, table_dir)
        if name in FLAT_SUFFIXES and not filesystem.exists(
            self.spark, f"{table_dir}.parquet"
        ):
            if any(filesystem.glob_names(self.spark, f"{self.data_dir}/*/*_issues")):
                return scan_flat_files(self.spark, self.data_dir, name)
        return None

    def _narrow(self, name: str, df: DataFrame, *extra_columns: str) -> DataFrame:
        df = df.select(*StructType.fromDDL(TABLE_SCHEMAS[name]).names, *extra_columns)
        if name == "listing_pages":
            df = df.filter(f"NOT ({_IS_MISNAMED})")
        if self.fetched_before and "fetched_at" in df.columns:
            df = df.filter(F.col("fetched_at") < F.lit(self.fetched_before))
        # Profiles skip the repo filter: they describe the same user whichever repo was crawled.
        if self.repos is None or name == "profile_files" or "repo" not in df.columns:
            return df
        return df.filter(F.col("repo").isin(list(self.repos)))

    def crawled_repos(self) -> DataFrame:
        """Return the distinct repos that have saved issue documents."""
        return self.read("issue_files").select("repo").distinct()

    def issue_keys(self) -> DataFrame:
        """Return the distinct (repo, number) keys of the stored issues."""
        return self.read("issues").select(*ISSUE_KEY).distinct()

    def issue_fetches(self) -> DataFrame:
        """Return all stored issue versions as flattened records."""
        return records.flatten_stored_issues(self.read("issues"))

    def comment_fetches(self) -> DataFrame:
        """Return all stored comment versions as flattened records."""
        return records.flatten_stored_comments(self.read("issue_comments"))

    def issues(self) -> DataFrame:
        """Return the latest version of each issue."""
        return records.current_issues(self.issue_fetches())

    def comments(self) -> DataFrame:
        """Return the latest version of each comment."""
        return records.current_comments(self.comment_fetches())

    def profiles(self) -> DataFrame:
        """Return the latest profile for each login."""
        return records.get_latest_profiles(self.read("user_profiles"))
