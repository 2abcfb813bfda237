"""Header validation for incoming CSV files before they are loaded."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.csv_text import normalize_header
from dialbook.functions.nulls import is_blank
from dialbook.sources import schemas
from dialbook.sources.tables import read_table


def audit_headers(lines: DataFrame, expected_cols: Sequence[str]) -> DataFrame:
    """Return each file's missing and extra columns, header match flag and record count."""
    line = F.col("line")
    is_header = F.col("line_no") == 1
    # Only the few header lines are compared as text; data lines are just counted.
    file_stats = (
        lines.groupBy("file_name", F.when(is_header, line).alias("header"))
        .agg(F.count_if(~is_header & ~is_blank(line)).alias("records"))
        .groupBy("file_name")
        .agg(F.min("header").alias("header"), F.sum("records").alias("records"))
    )
    actual_header = F.coalesce(
        F.split(normalize_header(F.col("header")), ","), F.array()
    )
    expected_header = F.lit(list(expected_cols))
    extra_cols = F.filter(actual_header, lambda name: ~name.isin(*expected_cols))
    return file_stats.select(
        "file_name",
        F.array_join(F.array_except(expected_header, actual_header), ",").alias(
            "missing_columns"
        ),
        F.array_join(extra_cols, ",").alias("extra_columns"),
        (actual_header == expected_header).alias("as_expected"),
        "records",
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV file's header against the expected schema before loading.

    Returns one row per file in the three raw tables, with its missing columns, extra columns and
    record count. Case and a byte order mark are ignored, but column order must match.
    """
    audits = [
        audit_headers(read_table(spark, data_dir, source), schema.names).select(
            F.lit(source).alias("source"), "*"
        )
        for source, schema in schemas.RAW_RECORD_SCHEMAS.items()
    ]
    return reduce(DataFrame.unionByName, audits)
