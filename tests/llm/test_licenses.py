import random
import re

import pytest

from dialbook.llm.license_expressions import parse_expression
from dialbook.llm.licenses import NOTICES, with_licenses
from tests.helpers import get_physical_plan
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    make_documents,
    with_extra_columns,
)


# All license notices and SPDX tags in this file are synthetic test data and grant no license.
def collect_licenses(spark, texts):
    return with_licenses(make_documents(spark, texts)).orderBy("doc_id").collect()


@pytest.mark.parametrize(
    ("written", "text", "terms"),
    [
        ("MIT. Or else", "mit", "permissive"),
        ("GPL-3.0-or-later */", "gpl-3", "copyleft"),
        ("CC-BY-NC-4.0 -->", "cc-by-nc", "restricted"),
        ("MIT or GPL-2.0+\nAND SSPL-1.0", "mit OR gpl-2", "permissive"),
        ("MIT OR ISC AND GPL-2.0", "mit OR isc AND gpl-2", "permissive"),
        ("GPL-2.0 AND ISC OR MIT", "gpl-2 AND isc OR mit", "permissive"),
        ("(MIT OR ISC) AND GPL-2.0)", "(mit OR isc) AND gpl-2", "copyleft"),
        (
            "MIT AND GPL-2.0 WITH An-exception",
            "mit AND gpl-2 WITH an-exception",
            "weak-copyleft",
        ),
        ("LicenseRef-own AND CC0-1.0", "licenseref-own AND cc0", "unknown"),
    ],
)
def test_parses_license_expressions(written, text, terms):
    expression = parse_expression(written.encode())
    assert (expression.text, expression.terms) == (text, terms)
    assert "an-exception" not in expression.labels


@pytest.mark.parametrize(
    "written",
    [
        "",
        "OR A",
        "A OR",
        "(A",
        "()",
        "A AND (",
        "(A OR B) WITH C",
        "A WITH (B)",
        "A WITH B WITH C",
    ],
)
def test_malformed_expressions_return_none(written):
    assert parse_expression(written.encode()) is None


def test_phrase_occurrences_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        *NOTICES,
        "CC",
        "BY",
        "NC",
        "cc_by\x00nc",
        "thunder the mit license",
        "cc by ncé",
    ]
    separators = [" ", "-", ",\n", "\x7f", "\xa0", ""]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(size))
        for size in [*range(60), 20_000]
    ]
    for text, row in zip(texts, collect_licenses(spark, texts), strict=True):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        expected = [
            (start, phrase, label)
            for phrase, label in NOTICES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        assert (row.n_words, [*map(tuple, row.findings)]) == (
            len(words),
            sorted(expected),
        )


def test_combines_spdx_tags_and_notices(spark):
    tag = "SPDX-License-Identifier:"
    texts = [
        f"é // {tag} MIT OR Apache-2.0\nPhoto: CC BY-SA",
        "Under the GNU General Public License, version 3.",
        f"{tag} (MIT",
        *[None, "", "nothing", "nothing"],
    ]
    rows = collect_licenses(spark, texts)
    assert [finding.label for finding in rows[0].findings] == [
        "mit",
        "apache-2",
        "cc-by-sa",
    ]
    assert [(row.expression, row.terms, row.score) for row in rows] == [
        ("cc-by-sa AND (mit OR apache-2)", "copyleft", 1.0),
        ("gpl-3", "copyleft", 0.8),
        ("unknown", "unknown", 0.3),
        *[(None, None, 0.0)] * 4,
    ]


def test_handles_column_collisions_and_empty_input(spark):
    result = with_licenses(
        with_extra_columns(make_documents(spark, ["a b"]), "_fields_0 word n_words")
    )
    assert_extra_columns_preserved(result, "_fields_0 word")
    assert result.first().n_words == 2 and "Exchange" not in get_physical_plan(result)
    assert collect_licenses(spark, []) == []
