"""Detect license notices and SPDX tags in text using a single Aho-Corasick automaton."""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from dialbook.llm.batches import map_text_batches
from dialbook.llm.license_expressions import (
    TERMS,
    LicenseExpression,
    parse_expression,
    get_license_terms,
)
from dialbook.llm.rows import with_struct_fields

SPDX_TAG = "spdx license identifier"

# Common license notice phrases, mapped to their license labels.
COMMON_NOTICES = {
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "under the mit license": "mit",
}
NOTICES = {
    **COMMON_NOTICES,
    "all rights reserved": "all-rights-reserved",
    "apache license 2": "apache-2",
    "boost software license": "bsl-1",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}

# Confidence score for each type of finding.
_TAG_SCORE = 1.0
_NOTICE_SCORE = 0.8
_BROKEN_TAG_SCORE = 0.3
_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_TAG_SEPARATOR_PATTERN = re.compile(rb"[ \t]*:?")
_RESULT_SCHEMA = """struct<
    n_words bigint,
    findings array<struct<word bigint, phrase string, label string>>,
    expression string,
    terms string,
    score double
>"""


class Finding(NamedTuple):
    """A matched phrase with its zero-based starting word index."""

    word: int
    phrase: str
    label: str | None


def with_licenses(
    documents: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    text_column: str = "text",
) -> DataFrame:
    """Scan for licenses and add ``n_words``, ``findings``, ``expression``, ``terms`` and ``score``.

    Text is split into words on ASCII control characters, spaces and punctuation, and ASCII letters
    are lowercased. ``findings`` lists all phrase matches in order, including overlapping ones. An
    SPDX tag yields one finding per license in its expression, or one unlabeled finding if the
    expression is malformed.

    ``expression`` combines all tags and notices with AND, using the longest notice when several
    start at the same word. ``terms`` is one of ``TERMS``. The score is 1 for a valid tag, 0.8 for a
    notice and 0.3 if there are only malformed tags. With no findings (e.g. null or empty text), the
    score is 0 and ``expression`` and ``terms`` are null. Each row is scanned independently and in
    full, in linear time and without a shuffle.

    :param notices: mapping from notice phrase to license label.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, SPDX_TAG: None}.items():
        pattern = _join_and_pad(phrase.encode().translate(_WORD_BYTES).split())
        automaton.add_word(pattern, (len(pattern), phrase, label))
    automaton.make_automaton()

    def scan_batch(texts: list[bytes]) -> list[tuple]:
        return [_scan_licenses(text, automaton) for text in texts]

    return with_struct_fields(
        documents, map_text_batches(scan_batch, text_column, _RESULT_SCHEMA)
    )


def _join_and_pad(words: list[bytes]) -> str:
    """Join words with single spaces and pad both ends, so that only whole words match."""
    return f" {b' '.join(words).decode('latin-1')} "


def _find_matches(
    words: list[bytes], automaton: ahocorasick.Automaton
) -> Iterator[Finding]:
    padded_text = _join_and_pad(words)
    word_index = 0
    prev_start = 0
    matches = [
        (end - match[0] + 1, *match) for end, match in automaton.iter(padded_text)
    ]
    for start, _, phrase, label in sorted(matches):
        word_index = word_index + padded_text.count(" ", prev_start, start)
        prev_start = start
        yield Finding(word_index, phrase, label)


def _scan_licenses(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    normalized = text.translate(_WORD_BYTES)
    words = normalized.split()
    findings, score, word_ends = [], 0.0, None
    expressions: dict[int, LicenseExpression] = {}
    for match in _find_matches(words, automaton):
        if match.phrase != SPDX_TAG:
            expressions[match.word] = LicenseExpression(
                match.label, [match.label], get_license_terms(match.label)
            )
            findings.append(match)
            score = max(score, _NOTICE_SCORE)
            continue
        if word_ends is None:
            in_word = np.frombuffer(normalized + b" ", np.uint8) != ord(" ")
            word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
        tag_end = _TAG_SEPARATOR_PATTERN.match(
            text, word_ends[match.word + SPDX_TAG.count(" ")]
        ).end()
        expression = parse_expression(text, tag_end)
        expressions[match.word] = expression or LicenseExpression(
            "unknown", [None], "unknown"
        )
        findings += [
            match._replace(label=label) for label in expressions[match.word].labels
        ]
        score = max(score, _TAG_SCORE if expression else _BROKEN_TAG_SCORE)

    parts = sorted({expr.text for expr in expressions.values()})
    combined = " AND ".join(
        f"({part})" if " OR " in part and parts[1:] else part for part in parts
    )
    terms = min(
        (expr.terms for expr in expressions.values()), key=TERMS.index, default=None
    )
    return len(words), findings, combined or None, terms, score
