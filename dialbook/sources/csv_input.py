"""Readers for the offices' raw CSV files: a header on line 1, then one record per non-blank line.

Parsing is permissive, so malformed records never fail a load. Empty and missing fields become null,
extra fields are ignored, and an invalid number nulls only its own column. Large files are read in
splits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from dialbook.functions.csv_text import (
    BLANK_LINE_PATTERN,
    field_at,
    normalize_header,
    cast_field,
    unquoted,
    split_raw_fields,
)
from dialbook.functions.nulls import is_blank
from dialbook.operators.joins import join_lookup
from dialbook.workspace import stage

Reader = DataFrameReader | DataStreamReader

# Each file's layout is a path and a few column positions, so this many take a few megabytes.
_MAX_BROADCAST_FILES = 20_000


def read_as_text(reader: Reader, path: str, columns: Sequence[str]) -> DataFrame:
    """Read fields by position as strings, without casting.

    :param reader: ``spark.read`` or ``spark.readStream``.
    """
    values = [
        unquoted(F.get("fields", index)).alias(name)
        for index, name in enumerate(columns)
    ]
    return _read_records(reader, path).select(values)


def read_by_position(reader: Reader, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, mapping fields to ``schema`` by position and ignoring the header."""
    return _cast_to_schema(read_as_text(reader, path, schema.names), schema)


def read_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with differing headers, mapping fields to ``schema`` by column name.

    Matching ignores case and a byte order mark, and uses the first of any duplicate names. Missing
    columns are null. Files are read lazily unless there are more than ``_MAX_BROADCAST_FILES``.
    """
    lines = spark.read.text(path, recursiveFileLookup=True)
    positions = [F.array_position("names", name).alias(name) for name in schema.names]
    records = _read_records(spark.read, path)
    layouts = _extract_headers(lines).select("file", *positions)
    if len(lines.inputFiles()) <= _MAX_BROADCAST_FILES:
        joined = records.join(F.broadcast(layouts), "file")
    else:
        joined = join_lookup(records, stage(layouts), ["file"])
    values = [
        unquoted(field_at(F.col("fields"), F.col(name))).alias(name)
        for name in schema.names
    ]
    return _cast_to_schema(joined.select(values), schema)


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        [cast_field(F.col(f.name), f.dataType).alias(f.name) for f in schema]
    )


def _read_records(reader: Reader, path: str) -> DataFrame:
    """Read each record's source ``file`` and raw ``fields``.

    Spark's CSV reader is used only to skip headers: its separator and quote are set to line
    terminators, which never occur within a line. It also drops lines containing only tabs and other
    control characters. Those count as records, so they are recovered with the text reader.
    """
    reader = reader.schema("value string").option("recursiveFileLookup", True)
    line = F.col("value")
    control_lines = reader.text(path).filter(
        line.rlike(BLANK_LINE_PATTERN) & ~is_blank(line)
    )
    csv_lines = reader.csv(path, header=True, sep="\r", quote="\n")
    columns = [
        F.col("_metadata.file_path").alias("file"),
        split_raw_fields(line).alias("fields"),
    ]
    return csv_lines.select(columns).union(control_lines.select(columns))


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Parse column ``names`` from each file's first line. Row ids follow file order in a split."""
    first_split_lines = lines.filter(F.col("_metadata.file_block_start") == 0).select(
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    names = F.transform(
        split_raw_fields(normalize_header(F.min_by("value", "place"))), unquoted
    )
    return first_split_lines.groupBy("file").agg(names.alias("names"))
