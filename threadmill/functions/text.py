"""Extract words, mentions and links from Markdown text, and strip boilerplate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = "[A-Za-z0-9]+"

_MENTION = r"@(?<![A-Za-z0-9]@)([A-Za-z0-9-]+)"
_ISSUE_LINK = r"#(?<![A-Za-z0-9]#)([0-9]{1,18})(?![A-Za-z0-9])"
_DUPLICATE_MARKER = r"\A(?i)duplicate of #([0-9]+)"

# The second alternative captures an unclosed comment through the end of the text so that the
# replacement can restore it. This keeps the scan linear when there are many unclosed comments.
_HTML_COMMENT = r"(?s)<!--.*?-->|(<!--.*)"
_HEADING_LINE = r"(?md)^ *+(?:#{1,6} ++[^\n]+|\*\*[^*\n]+\*\*:? *+)(?:\n|\z)"


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase ASCII alphanumeric words."""
    ascii_only = F.regexp_replace(text, r"[^\x00-\x7F]+", " ")
    return F.regexp_extract_all(F.lower(ascii_only), F.lit(WORD), 0)


def mentioned_logins(text: Column | str) -> Column:
    """Extract distinct, lowercased `@login` mentions, ignoring email addresses."""
    mentions = F.regexp_extract_all(text, F.lit(_MENTION), 1)
    return F.array_distinct(F.transform(mentions, lambda login: F.lower(login)))


def linked_numbers(text: Column | str) -> Column:
    """Extract distinct issue numbers referenced as `#123`, ignoring hex colours like `#12ab34`."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(_ISSUE_LINK), 1).cast("array<bigint>")
    )


def duplicate_target(text: Column | str) -> Column:
    """The number in a text that starts with `Duplicate of #123`, in any case, else null."""
    return F.get(F.regexp_extract_all(text, F.lit(_DUPLICATE_MARKER), 1), 0).try_cast(
        "bigint"
    )


def without_template(text: Column | str) -> Column:
    """Strip issue template boilerplate: HTML comments, headings and surrounding whitespace."""
    normalized = F.replace(text, F.lit("\r\n"), F.lit("\n"))
    without_comments = F.regexp_replace(normalized, _HTML_COMMENT, "$1")
    return F.btrim(
        F.regexp_replace(without_comments, _HEADING_LINE, ""), F.lit(" \t\n")
    )
