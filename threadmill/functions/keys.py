"""Build and parse the issue numbers, file names and URLs used by the crawler."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Templates for the URLs the crawler fetches and the file names it saves responses under.
API_URL = "https://api.tracker.example.com"
ISSUE_URL = "{api}/repos/{repo}/issues/{number}"
PROFILE_URL = "{api}/users/{login}"
ISSUE_FILE = "issue_detail_{number}.json"
THREAD_FILE = "issue_comment_{number}.json"
PROFILE_FILE = "user_detail_{login}.json"


def render_template(template: str, **values: Column | str) -> Column:
    """Fill a template's `{name}` placeholders from columns. A null value makes the result null."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if field is not None:
            parts.append(values[field])
    return F.concat(*parts)


def padded_key(number: Column | str) -> Column:
    """Zero-pad an issue number to five digits. Longer numbers are not truncated."""
    return F.when(F.isnotnull(number), F.format_string("%05d", number))


def number_from_comment_url(url: Column | str) -> Column:
    """Extract the issue number from `https://host/owner/name/issues/NUMBER#fragment`, or null."""
    last_segment = F.split_part(url, F.lit("/"), F.lit(7))
    return F.substring_index(last_segment, "#", 1).try_cast("bigint")


def number_from_comments_endpoint(url: Column | str) -> Column:
    """Extract the issue number from a URL ending in `/NUMBER/comments`, or null."""
    return F.split_part(url, F.lit("/"), F.lit(-2)).try_cast("bigint")


def number_from_file_name(name: Column | str) -> Column:
    """Extract the issue number from a file name ending in `_NUMBER.json`, or null."""
    return F.regexp_extract(name, r"_([0-9]+)\.json\z", 1).try_cast("bigint")
