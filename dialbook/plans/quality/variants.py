"""Detect spelling variants that reports miss when matching strings exactly."""

from collections.abc import Mapping
from functools import reduce
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.operators.spellings import find_canonical_spellings
from dialbook.sources.tables import read_table

# The tables and columns that the management reports filter or group by.
CATEGORICAL_COLUMNS = (
    ("employee_calls", "area"),
    ("employee_sales", "country"),
    ("employee_sales", "product_sold"),
)

# ISO 3166 codes and other common aliases for the countries the company sells in.
COUNTRY_ALIASES = MappingProxyType(
    {
        "AT": "Austria",
        "BE": "Belgium",
        "CI": "Côte d'Ivoire",
        "CW": "Curaçao",
        "CZ": "Czechia",
        "DE": "Germany",
        "DK": "Denmark",
        "ES": "Spain",
        "FI": "Finland",
        "FR": "France",
        "GB": "United Kingdom",
        "GR": "Greece",
        "Holland": "Netherlands",
        "IE": "Ireland",
        "IT": "Italy",
        "KR": "Korea, Republic of",
        "LU": "Luxembourg",
        "NL": "Netherlands",
        "NO": "Norway",
        "PL": "Poland",
        "PT": "Portugal",
        "SE": "Sweden",
        "The Netherlands": "Netherlands",
        "TR": "Türkiye",
        "UK": "United Kingdom",
    }
)


def find_spelling_variants(
    df: DataFrame, column: str, aliases: Mapping[str, str], rare_share: float
) -> DataFrame:
    """Return non-canonical spellings, plus other rare values with a null ``usual_spelling``."""
    spellings = find_canonical_spellings(df, column, aliases)
    is_rare = (
        F.col("row_count") < rare_share * spellings.agg(F.sum("row_count")).scalar()
    )
    corrections = spellings.withColumn(
        "usual_spelling", F.nullif("usual_spelling", "spelling")
    )
    return corrections.filter(F.col("usual_spelling").isNotNull() | is_rare)


def spelling_variants(
    spark: SparkSession,
    data_dir: str,
    country_aliases: Mapping[str, str] = COUNTRY_ALIASES,
    rare_share: float = 0.002,
) -> DataFrame:
    """List the spelling variants of areas, countries and products, with their row counts.

    The IT report misses an employee in area 'it', and the Dutch report a sale in 'Netherlands ' or
    'NL'. Each row maps one such ``spelling`` to its canonical form, ``usual_spelling``. A value
    found in less than ``rare_share`` of the rows may be a typo that no rule covers; it is listed
    for manual review, without a correction.
    """
    reports = []
    for source, column in CATEGORICAL_COLUMNS:
        aliases = country_aliases if column == "country" else {}
        variants = find_spelling_variants(
            read_table(spark, data_dir, source), column, aliases, rare_share
        )
        source_cols = F.lit(source).alias("source"), F.lit(column).alias("column_name")
        reports.append(variants.select(*source_cols, "*"))
    return reduce(DataFrame.unionByName, reports)
