"""Schema definitions for the tracker's JSON documents and the crawler's tables."""

# Reaction count fields, in table column order.
REACTIONS = (
    "total_count",
    "plus_one",
    "minus_one",
    "laugh",
    "hooray",
    "confused",
    "heart",
    "rocket",
    "eyes",
)
ISSUE_REACTIONS = tuple(f"issue_reactions_{name}" for name in REACTIONS)
COMMENT_REACTIONS = tuple(f"comment_reactions_{name}" for name in REACTIONS)

ISSUE_KEY = ["repo", "number"]

# Sort order for selecting the latest response to a request; `fetch_id` is only a tiebreaker.
FETCH_ORDER = ["fetched_at", "fetch_id"]

_ACCOUNT_DETAILS_JSON = """
    id bigint, node_id string, avatar_url string, gravatar_id string, url string,
    html_url string, followers_url string, following_url string, gists_url string,
    starred_url string, subscriptions_url string, organizations_url string, repos_url string,
    events_url string, received_events_url string, type string, site_admin boolean"""
_ACCOUNT_JSON = f"login variant, {_ACCOUNT_DETAILS_JSON}"
_REACTIONS_JSON = """
    url string, total_count bigint, `+1` bigint, `-1` bigint, laugh bigint, hooray bigint,
    confused bigint, heart bigint, rocket bigint, eyes bigint"""

# Spark coerces any JSON value into a string field, so text fields that jobs rely on are declared
# as variants and kept only if they hold a string. Timestamps are declared as strings and parsed
# later, so that only ISO timestamps are accepted. Labels are parsed individually, so that a
# malformed label does not invalidate the others.
LABEL_JSON = """
    id bigint, node_id string, url string, name variant, color string, `default` boolean,
    description string"""
ISSUE_JSON = f"""
    id bigint, number bigint, title variant, body variant, user struct<{_ACCOUNT_JSON}>,
    author_association variant, labels array<variant>, state variant,
    state_reason string, locked boolean, active_lock_reason string, comments bigint,
    created_at string, updated_at string, closed_at string, closed_by struct<{_ACCOUNT_JSON}>,
    assignee struct<{_ACCOUNT_JSON}>,
    assignees array<struct<login string, {_ACCOUNT_DETAILS_JSON}>>,
    milestone struct<number bigint, title variant>, reactions struct<{_REACTIONS_JSON}>,
    performed_via_github_app string, node_id string, url string, html_url variant,
    repository_url string, labels_url string, comments_url variant, events_url string,
    timeline_url string"""
COMMENT_JSON = f"""
    id bigint, url string, html_url variant, user struct<{_ACCOUNT_JSON}>,
    author_association variant, body variant, created_at string, updated_at string,
    reactions struct<{_REACTIONS_JSON}>"""
PROFILE_JSON = f"""{_ACCOUNT_JSON},
    name variant, email variant, company variant, location variant, followers bigint,
    hireable boolean, public_repos bigint"""
LISTING_ENTRY_JSON = (
    "number bigint, state variant, title variant, user struct<login variant>"
)

_AUTHOR_STRUCT = "struct<login string, id bigint, type string, site_admin boolean>"
_REACTIONS_STRUCT = "struct<" + ", ".join(f"{name} bigint" for name in REACTIONS) + ">"
_LANDED_FILE_SCHEMA = """
    fetch_id bigint, repo string, file_name string, fetched_at timestamp, payload string"""

TABLE_SCHEMAS = {
    "listing_pages": """
        fetch_id bigint, crawl_id bigint, repo string, page int, fetched_at timestamp,
        http_status int, payload string""",
    "issue_files": _LANDED_FILE_SCHEMA,
    "comment_files": _LANDED_FILE_SCHEMA,
    "profile_files": _LANDED_FILE_SCHEMA,
    "issues": f"""
        issue_id bigint, repo string, number bigint, fetched_at timestamp, title string,
        body string, author {_AUTHOR_STRUCT}, author_association string,
        labels array<struct<
            id bigint, name string, color string, is_default boolean, description string>>,
        state string, locked boolean, comments bigint, created_at timestamp,
        updated_at timestamp, closed_at timestamp, reactions {_REACTIONS_STRUCT}""",
    "issue_comments": f"""
        comment_id bigint, repo string, html_url string, fetched_at timestamp, author {_AUTHOR_STRUCT},
        author_association string, body string, created_at timestamp, updated_at timestamp,
        reactions {_REACTIONS_STRUCT}""",
    "user_profiles": """
        login string, user_id bigint, fetched_at timestamp, name string, email string,
        company string, location string, followers bigint""",
    "issue_vectors": """
        entry_id bigint, issue_id bigint, repo string, inserted_at timestamp,
        vector array<float>, text string, subject string""",
    "search_requests": "request_id bigint, query_text string, subject string, vector array<float>",
    "gazetteer": "place_id bigint, place string, country string, lat double, lon double",
}
