"""Parameterized row filtering and column renaming."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Renaming = Mapping[str, str] | Iterable[tuple[str, str]]


def filter_by_values(df: DataFrame, column: str, values: object) -> DataFrame:
    """Keep rows where ``column`` matches a scalar or any value in an iterable. Null never matches."""
    is_collection = isinstance(values, Iterable) and not isinstance(
        values, (str, bytes)
    )
    return df.filter(F.col(column).isin(list(values) if is_collection else [values]))


def rename_columns(df: DataFrame, renames: Renaming) -> DataFrame:
    """Apply column renames in order, skipping names that don't exist at that step.

    Matching is case-insensitive, like Spark's column resolution.

    :param renames: old to new names; a list of pairs may rename the same name twice.
    :raises ValueError: if a step produces duplicate column names.
    """
    names = df.columns
    for old, new in renames.items() if isinstance(renames, Mapping) else renames:
        names = [new if name.lower() == old.lower() else name for name in names]
        if Counter(name.lower() for name in names)[new.lower()] > 1:
            raise ValueError(f"Renaming {old!r} gives two columns the name {new!r}")
    return df.toDF(*names)
