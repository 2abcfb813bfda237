"""Strict ingestion: malformed records are quarantined with their location and rejection reason."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from dialbook.functions import csv_text
from dialbook.functions.nulls import is_blank
from dialbook.operators.joins import join_summary
from dialbook.session import run_concurrently
from dialbook.sources import schemas
from dialbook.sources.tables import read_table, write_table
from dialbook.workspace import materialize, output_root

# Columns with these names must contain plain numeric values in any file where they appear.
_NUMBER_TYPES = {
    field.name: field.dataType
    for schema in schemas.RAW_RECORD_SCHEMAS.values()
    for field in schema
    if isinstance(field.dataType, NumericType)
}


def check_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate each non-blank data line against its file's header.

    ``reason`` is the first failed check out of 'open_quote', 'field_count', 'bad_number' and
    'no_id', or null for a valid line. ``record`` holds the line's values cast to ``schema``.
    """
    col_names = list(dict.fromkeys([*schema.names, *_NUMBER_TYPES]))
    line = F.col("line")
    file_layouts = (
        lines.filter("line_no = 1")
        .groupBy("file_name")
        .agg(csv_text.parse_header(F.min(line)).alias("names"))
        .select(
            "file_name",
            F.size("names").alias("width"),
            *[F.array_position("names", name).alias(name) for name in col_names],
        )
    )
    data_lines = lines.filter((F.col("line_no") != 1) & ~is_blank(line))
    fields = F.col("fields")
    parsed = (
        join_summary(data_lines, file_layouts, ["file_name"], "left")
        .withColumn("fields", csv_text.split_fields(line))
        .withColumns(
            {name: csv_text.field_at(fields, F.col(name)) for name in col_names}
        )
    )
    typed_cols = [
        csv_text.cast_field(F.col(f.name), f.dataType).alias(f.name) for f in schema
    ]
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        _rejection_reason().alias("reason"),
        F.struct(typed_cols).alias("record"),
    )


def _rejection_reason() -> Column:
    invalid_numbers = [
        F.when(csv_text.cast_field(F.col(name), data_type).isNull(), F.col(name))
        for name, data_type in _NUMBER_TYPES.items()
    ]
    return (
        F.when(csv_text.has_unclosed_quote(F.col("line")), "open_quote")
        .when(F.size("fields") != F.zeroifnull("width"), "field_count")
        .when(F.coalesce(*invalid_numbers).isNotNull(), "bad_number")
        .when(F.col("id").isNull(), "no_id")
    )


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid records and quarantine malformed lines for the offices to correct.

    Each record is written to ``accepted/<source>`` or ``rejected_lines``. Returns the latter.
    """
    output_dir = output_root(spark, output_dir)

    def ingest_source(source: str, schema: StructType) -> DataFrame:
        validated = materialize(
            check_records(read_table(spark, data_dir, source), schema)
        )
        accepted = validated.filter("reason IS NULL").select("record.*")
        write_table(accepted, f"{output_dir}/accepted/{source}")
        rejected = validated.filter("reason IS NOT NULL").drop("record")
        return rejected.select(F.lit(source).alias("source"), "*")

    rejected_dfs = run_concurrently(
        spark,
        [
            partial(ingest_source, *entry)
            for entry in schemas.RAW_RECORD_SCHEMAS.items()
        ],
    )
    return write_table(
        reduce(DataFrame.unionByName, rejected_dfs), f"{output_dir}/rejected_lines"
    )
