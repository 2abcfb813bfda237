"""Canonicalization of spelling variants in categorical columns, such as country."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialbook.functions.nulls import is_blank
from dialbook.operators.joins import join_summary


def find_canonical_spellings(
    df: DataFrame, column: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """List each non-blank ``spelling`` in ``column`` with its ``row_count`` and ``usual_spelling``.

    Spellings are equivalent if they differ only in case or leading and trailing spaces. The most
    frequent one is canonical, with ties broken by ascending code point order.

    :param aliases: maps additional variants to the spelling they are equivalent to.
    """
    spellings = df.groupBy(F.col(column).alias("spelling")).agg(
        F.count("*").alias("row_count")
    )
    normalized_aliases = {
        alias.lower(): target.lower() for alias, target in (aliases or {}).items()
    }
    frequency_window = Window.partitionBy("meaning").orderBy(
        F.desc("row_count"), "spelling"
    )
    return (
        spellings.filter(~is_blank(F.col("spelling")))
        .withColumn("meaning", F.lower(F.trim("spelling")))
        .replace(normalized_aliases, subset="meaning")
        .select(
            "spelling",
            "row_count",
            F.first("spelling").over(frequency_window).alias("usual_spelling"),
        )
    )


def canonicalize_spellings(df: DataFrame, column: str) -> DataFrame:
    """Replace each value of ``column`` with its canonical spelling, and blanks with null."""
    lookup = find_canonical_spellings(df, column).select(
        F.col("spelling").alias(column), "usual_spelling"
    )
    joined = join_summary(df, lookup, [column], "left")
    return joined.withColumn(column, F.col("usual_spelling")).select(df.columns)
