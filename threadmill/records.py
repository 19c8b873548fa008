"""Flattened issue, comment and user records shared by all jobs.

Stored rows and parsed JSON documents are normalized to the same column names, so jobs are
independent of the input source. Columns common to issues and comments are prefixed with `issue_`
or `comment_`, so the two can be joined without renaming.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.keys import number_from_comment_url
from threadmill.functions.labels import label_names
from threadmill.functions.people import BOTS, is_listed_bot, name_company
from threadmill.operators.geocoding import geocode_locations
from threadmill.operators.ranking import get_latest_records
from threadmill.operators.shaping import flatten_records
from threadmill.schemas import ISSUE_KEY

_SHARED_PREFIXES = ("user_", "reactions_", "created_at", "updated_at")


def _rename_columns(df: DataFrame, entity: str, overrides: dict[str, str]) -> DataFrame:
    overrides = {"id": f"{entity}_id", "body": f"{entity}_text", **overrides}

    def get_target_name(column: str) -> str:
        if column.startswith(_SHARED_PREFIXES):
            return f"{entity}_{column}".replace("+1", "plus_one").replace(
                "-1", "minus_one"
            )
        return overrides.get(column, column)

    return df.toDF(*map(get_target_name, df.columns))


def rename_issue_columns(df: DataFrame) -> DataFrame:
    """Rename the columns of flattened issue documents to their canonical names."""
    return _rename_columns(df, "issue", {"comments": "n_comments"})


def rename_comment_columns(df: DataFrame) -> DataFrame:
    """Rename the columns of flattened comment documents to their canonical names."""
    return _rename_columns(
        df, "comment", {"author_association": "comment_author_association"}
    )


def build_issue_records(documents: DataFrame) -> DataFrame:
    """Flatten nested issues and add `label_names`."""
    issues = documents.withColumn("label_names", label_names("labels"))
    return rename_issue_columns(flatten_records(issues))


def build_comment_records(documents: DataFrame) -> DataFrame:
    """Flatten nested comments and add their issue's `number`, null if the URL has none."""
    comments = documents.withColumn("number", number_from_comment_url("html_url"))
    return rename_comment_columns(flatten_records(comments))


def build_user_records(
    profiles: DataFrame, gazetteer: DataFrame | None = None
) -> DataFrame:
    """Add a display label and coordinates to profiles. Coordinates are null without a gazetteer."""
    users = profiles.withColumn("name_company", name_company("name", "company"))
    if gazetteer is not None:
        return geocode_locations(users, gazetteer)
    null_coordinate = F.lit(None).cast("double")
    return users.withColumns(
        {"location_lat": null_coordinate, "location_lon": null_coordinate}
    )


def flatten_stored_issues(df: DataFrame) -> DataFrame:
    """Flatten a batch or streaming DataFrame read from the `issues` table."""
    return build_issue_records(df.withColumnRenamed("author", "user"))


def flatten_stored_comments(df: DataFrame) -> DataFrame:
    """Flatten a batch or streaming DataFrame read from the `issue_comments` table."""
    return build_comment_records(df.withColumnRenamed("author", "user"))


def current_issues(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot of each issue."""
    return get_latest_records(snapshots, ISSUE_KEY, ["fetched_at"])


def current_comments(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot of each comment."""
    return get_latest_records(snapshots, ["comment_id"], ["fetched_at"])


def get_latest_profiles(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot of each profile."""
    return get_latest_records(snapshots, ["login"], ["fetched_at"])


def exclude_bots(
    df: DataFrame, login_col: str, bots: Sequence[str] = BOTS
) -> DataFrame:
    """Filter out rows from listed bots. Rows from deleted accounts are retained."""
    return df.filter(~is_listed_bot(login_col, bots))


def filter_open(issues: DataFrame) -> DataFrame:
    """Return only open issues."""
    return issues.filter("state = 'open'")
