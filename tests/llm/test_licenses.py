import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    plain_words,
    sample_table,
)
from threadmill.llm.licenses import LICENSE_NAMES, document_licenses, scan_licenses
from threadmill.llm.templates import Automaton

# The copyright holder in this test data is fictional.
BSD = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * - Redistributions of source code must retain the above copyright notice, this list of
 *   conditions and the following disclaimer.
 * - Redistributions in binary form must reproduce the above copyright notice, this list of
 *   conditions and the following disclaimer in the documentation and/or other materials
 *   provided with the distribution. {}
 * THIS SOFTWARE IS PROVIDED BY ACME WIDGETS AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS OR IMPLIED
 * WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
 * FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
THIRD_CLAUSE = """3. Neither the name of Acme Widgets nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written
permission."""


def random_region(rng: random.Random, depth: int = 0) -> tuple[str, str]:
    """Generate random template markup over the tokens a, b and c, and its character-level regex."""
    kind = rng.randrange(7 if depth < 2 else 6)
    if kind < 2:
        letter = rng.choice("abc")
        return f" {letter} ", letter
    if kind < 6:
        var_pattern = [".{0,2}", ".{1,3}", rng.choice([".+", ".*"]), "a b|c|"][kind - 2]
        return (
            f'<<var;name="x";match="{var_pattern}">>',
            f"(?:{var_pattern.replace(' ', '')})",
        )
    markup, pattern = map(
        "".join, zip(*(random_region(rng, depth + 1) for _ in range(2)))
    )
    return f"<<beginOptional>>{markup}<<endOptional>>", f"(?:{pattern})?"


def test_automaton_matches_equivalent_regex():
    rng = random.Random(11)
    for _ in range(400):
        parts = [(" a ", "a"), *(random_region(rng) for _ in range(3))]
        rng.shuffle(parts)
        markup, pattern = map("".join, zip(*parts))
        text = "".join(rng.choices("abcd", k=12))
        spans = [(start, end) for end in range(13) for start in range(end)]
        expected_spans = [
            span for span in spans if re.fullmatch(pattern, text[slice(*span)])
        ]
        actual_spans = Automaton.compile(markup).find(list(text))
        assert {pos for span in actual_spans for pos in range(*span)} == {
            pos for span in expected_spans for pos in range(*span)
        }


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        'a <<var;name="x";match="[0-9]+">>',
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        Automaton.compile(markup)


def test_license_match_requires_exact_mandatory_text(spark):
    expected = {
        BSD.format(""): ["bsd-2-clause"],
        BSD.format(THIRD_CLAUSE): ["bsd-3-clause"],
        BSD.format("Not for military use."): [],
        BSD.format("").replace("are permitted", "are not permitted"): [],
        "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
        "Licensed under CC BY 4.0. All rights reserved.": [
            "cc-by-4.0",
            "all-rights-reserved",
        ],
        "Released under the GNU Lesser General Public Licence, v3": ["lgpl-3.0"],
        "We compared the MIT license with others.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    rows = by_id(scan_licenses(documents(spark, list(expected))))
    actual = [
        [match["label"] for match in rows[key]["license_matches"]]
        for key in sorted(rows)
    ]
    assert actual == list(expected.values())


def test_license_mentions_do_not_cross_document_boundaries(spark):
    docs = documents(
        spark, ["the MIT", "license; MIT-License, general public"]
    ).coalesce(1)
    mentions = [row["license_mentions"] for row in by_id(scan_licenses(docs)).values()]
    assert mentions == [[], [{"label": "mit", "start": 1, "end": 3}]]


def test_license_mentions_match_brute_force_on_sample_data(spark, data_dir):
    rows = by_id(document_licenses(spark, data_dir))
    for doc_id, text in sample_table(data_dir, "documents", "doc_id", "text").items():
        words, row = plain_words(text), rows[doc_id]
        label_by_position = {
            start: label
            for phrase, label in (
                (name.split(), label) for name, label in LICENSE_NAMES.items()
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(label_by_position))
        assert row["first_word"] == min(label_by_position, default=None)
        assert row["last_word"] == max(label_by_position, default=None)
        assert row["base_labels"] == ",".join(sorted(set(label_by_position.values())))
        assert set(label_by_position.values()) <= set(row["labels"].split(","))
    assert {"gpl,gpl-3.0", "cc-by-nc-4.0"} <= {row["labels"] for row in rows.values()}
