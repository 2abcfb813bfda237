"""Synthetic test documents in invented languages."""

import random

from tests.helpers import make_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "pu", "te", "ro", "si"],
    "bb": ["sch", "ung", "keit", "ü", "ber", "ach", "tz", "ein"],
    "cc": ["да", "ко", "ри", "ны", "ст", "ве", "жи", "ло"],
}
DOCUMENT_SCHEMA = "doc_id bigint, text string"


def make_words(seed, count, language="aa"):
    rng = random.Random(f"{seed} {language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def make_prose(seed, count, language="aa"):
    """Generate ``count`` words, grouped into sentences of up to eight words."""
    words = make_words(seed, count, language)
    return " ".join(
        f"{' '.join(words[n : n + 8]).capitalize()}." for n in range(0, count, 8)
    )


def make_documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with IDs from 0."""
    return make_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_extra_columns(df, names):
    """Add string columns that each hold their own name."""
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in names.split()])


def assert_extra_columns_preserved(df, names):
    rows = df.toArrow().select(names.split()).to_pylist()
    assert rows and all(row == {name: name for name in names.split()} for row in rows)
