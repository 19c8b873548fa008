"""Column expression tests on hand-picked values. Malformed strings and URLs are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from threadmill.exports.legacy import parse_printed_list
from threadmill.functions import json_text, keys, labels, people, text, times, vectors
from threadmill.operators.shaping import create_local_dataframe


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against (input, expected) pairs."""

    def check_cases(column_fn, cases, data_type="string"):
        inputs, expected = zip(*cases)
        df = create_local_dataframe(spark, f"value {data_type}", value=list(inputs))
        assert [row[0] for row in df.select(column_fn("value")).collect()] == list(
            expected
        )

    return check_cases


def test_extracts_issue_numbers_from_urls_and_file_names(check):
    repo_url = "https://tracker.example.com/a/b"
    check(
        keys.number_from_comment_url,
        [
            (f"{repo_url}/issues/123456#c-1", 123456),
            (f"{repo_url}/pull/7", 7),
            (f"{repo_url}/issues/n7#c", None),
            (f"{repo_url}/issues/1.5#c", None),
            (f"{repo_url}/issues", None),
            (None, None),
        ],
    )
    check(
        keys.number_from_comments_endpoint,
        [(f"{repo_url}/issues/8/comments", 8), ("x", None)],
    )
    check(
        keys.number_from_file_name,
        [
            ("issue_detail_123456.json", 123456),
            ("a_00007.json", 7),
            ("a_7.json\n", None),
        ],
    )


def test_padded_key_does_not_truncate(check):
    check(keys.padded_key, [(7, "00007"), (123456, "123456"), (None, None)], "bigint")


def test_render_template_propagates_nulls(check):
    check(
        lambda login: keys.render_template(keys.PROFILE_FILE, login=login),
        [
            ("x[bot]", "user_detail_x[bot].json"),
            ("{a}%s", "user_detail_{a}%s.json"),
            (None, None),
        ],
    )


def test_is_json_requires_a_single_complete_value(check):
    valid = ['{"a": 1, "a": 2}', " []\n", "null", '"text"', "1e3"]
    invalid = [
        None,
        "",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{}}",
        "{'a': 1}",
        "NaN",
        '"a\nb"',
        "1,2",
    ]
    check(json_text.is_json, [(value, value in valid) for value in valid + invalid])


def test_only_listed_logins_are_bots(check):
    check(
        people.is_listed_bot,
        [
            ("GPUtester", True),
            ("gputester", False),
            ("other[bot]", False),
            (None, False),
        ],
    )
    check(
        lambda login: people.is_listed_bot(login, []),
        [("GPUtester", False), (None, False)],
    )


def test_display_labels_and_company_keys(check):
    check(
        lambda column: people.name_company(column, column),
        [(None, "None (None)"), ("", " ()")],
    )
    check(
        people.company_key,
        [(" @ @Acme@ ", "acme@"), ("@", None), ("\tA", "\ta"), (None, None)],
    )


def test_label_names_preserves_order(check):
    check(
        labels.label_names,
        [
            ([{"name": "b"}, {"name": "a"}, None], ["b", "a", None]),
            ([], []),
            (None, []),
        ],
        "array<struct<name string>>",
    )


def test_known_area_requires_exactly_one_distinct_area(check):
    check(
        labels.known_area,
        [
            (["area/io", None, "area/io"], "area/io"),
            (["area/io", "area/ui"], None),
            ([], None),
        ],
        "array<string>",
    )


def test_words_tokenizes_before_lowercasing(check):
    check(
        text.words,
        [("\N{KELVIN SIGN}elvin İo a_B2", ["elvin", "o", "a", "b2"]), ("¿?", [])],
    )


def test_extracts_mentions_links_and_duplicate_targets(check):
    check(
        text.mentioned_logins,
        [("@Ann, (@ann) @b-@c ann@example.com @", ["ann", "b-", "c"])],
    )
    check(text.linked_numbers, [(f"#7 #007 a#8 #12ab ##9 #{'1' * 19}", [7, 9])])
    check(
        text.duplicate_target,
        [
            ("DUPLICATE of #12x", 12),
            (" Duplicate of #1", None),
            (f"duplicate of #{'9' * 30}", None),
        ],
    )


def test_template_removal(check):
    check(
        text.without_template,
        [
            (
                "<!-- a\r\nb -->\r\n## Steps\r\nkeep\r\n  **Setup**: \r\nthis ",
                "keep\nthis",
            ),
            ("<!-->a-->b<!-- open $1", "b<!-- open $1"),
            ("# \n####### seven\n**a*b**\n****", "# \n####### seven\n**a*b**\n****"),
            ("a\r# not a line # nor this", "a\r# not a line # nor this"),
            ("<!--" * 20_000, "<!--" * 20_000),
            (None, None),
        ],
    )


def test_timestamps_are_parsed_and_truncated_in_utc(check):
    check(
        lambda iso: times.period_start(times.parse_iso_time(iso), "quarter").cast(
            "string"
        ),
        [
            ("2024-03-31T23:59:59Z", "2024-01-01"),
            ("2024-04-01T01:00:00.5+02:00", "2024-01-01"),
            ("1969-12-31T23:59:59Z", "1969-10-01"),
            ("2024-02-30T00:00:00Z", None),
            ("2024", None),
        ],
    )


def test_seconds_between_rounds_down(check):
    epoch = F.timestamp_micros(F.lit(0))
    check(
        lambda micros: times.seconds_between(epoch, F.timestamp_micros(micros)),
        [(1_999_999, 1), (-1, -1)],
        "bigint",
    )


def test_detects_invalid_and_zero_vectors(check):
    non_finite = [
        ([1.0, value], "not_finite") for value in (None, math.nan, math.inf, -math.inf)
    ]
    check(
        lambda vector: vectors.vector_validation_error(vector, 2),
        [
            ([0.0, 0.0], None),
            (None, "null_vector"),
            ([], "wrong_dimension"),
            *non_finite,
        ],
        "array<float>",
    )
    check(
        vectors.is_zero,
        [([0.0, -0.0], True), ([], False), ([0.0, None], False), (None, False)],
        "array<float>",
    )


def test_parse_printed_list_round_trips_repr(check):
    escaped = ["\\n", "\n\t\r", "\x01\N{ZERO WIDTH SPACE}\U000e0067🐛"]
    lists = [[], [""], ["won't", '"q"', "both ' \"", "a, b]"], escaped]
    check(
        parse_printed_list, [(repr(names), names) for names in lists] + [(None, None)]
    )
