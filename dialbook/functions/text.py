"""Normalized keys for matching free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters and their unaccented equivalents, in matching order.
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooouuuuyy"


def compact_key(text: Column) -> Column:
    """Lowercase text and remove ASCII whitespace, preserving accents and Unicode form."""
    return F.regexp_replace(F.lower(text), r"\s+", "")


def spelling_key(name: Column) -> Column:
    """Lowercase a name and remove spaces, periods and commas: 'Acme B.V.' becomes 'acmebv'."""
    return F.translate(F.lower(name), " .,", "")


def normalized_words(name: Column) -> Column:
    """Normalize a name to lowercase words without accents, punctuation or parenthesized text."""
    stripped = F.regexp_replace(F.lower(name), r"\([^()]*\)|[.'\p{M}]", "")
    return F.trim(
        F.regexp_replace(
            F.translate(stripped, _ACCENTED_CHARS, _UNACCENTED_CHARS),
            r"[^\p{L}\p{N}]+",
            " ",
        )
    )
