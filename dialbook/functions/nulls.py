"""Predicates for null and blank values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all ``columns`` are non-null. Allows predicate pushdown, unlike ``dropna``."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def is_blank(text: Column) -> Column:
    """Return whether text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")
