"""Identify bots and maintainers, and format and normalize user profile fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accounts whose issues and comments are excluded by default. Matching is case-sensitive.
BOTS = ("dependabot[bot]", "GPUtester", "github-actions[bot]")

# The author_association values that identify a maintainer of the repo.
MAINTAINER_ROLES = ("OWNER", "MEMBER", "COLLABORATOR")

# Placeholder for a missing name or company in display labels and transcripts.
MISSING_NAME = "None"

# Group label that reports use for rows with no company, label or subject.
NULL_GROUP_LABEL = "(none)"


def is_listed_bot(login: str, bots: Sequence[str] = BOTS) -> Column:
    """Check whether the login is on the bot list. Returns false for a deleted account (null)."""
    return F.col(login).isin(list(bots)).eqNullSafe(True)


def is_person(login: str, bots: Sequence[str] = BOTS) -> Column:
    """Check whether the login is non-null and not on the bot list."""
    return F.col(login).isNotNull() & ~is_listed_bot(login, bots)


def is_maintainer(association: str) -> Column:
    """Check whether an author association is a maintainer role."""
    return F.col(association).isin(*MAINTAINER_ROLES)


def name_company(name: Column | str, company: Column | str) -> Column:
    """Build the display label `name (company)`. It is not unique; use the login as the user key."""
    placeholder = F.lit(MISSING_NAME)
    return F.concat(
        F.coalesce(name, placeholder),
        F.lit(" ("),
        F.coalesce(company, placeholder),
        F.lit(")"),
    )


def company_key(company: Column | str) -> Column:
    """Lowercase and trim a company name and strip leading `@`s. An empty result becomes null."""
    return F.nullif(F.lower(F.rtrim(F.ltrim(company, F.lit(" @")))), F.lit(""))


def normalize_location(location: Column | str) -> Column:
    """Trim and lowercase a location for matching, preserving accents."""
    return F.lower(F.trim(location))
