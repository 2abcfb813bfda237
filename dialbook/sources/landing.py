"""Restore CSV files from tables of archived raw lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.csv_text import BLANK_LINE_PATTERN
from dialbook.session import run_concurrently
from dialbook.sources.tables import SUCCESS_MARKER_OPTIONS, read_table
from dialbook.workspace import new_folder

LINES_PER_CHUNK = 1_000_000

# Placeholder for a missing or blank line 1, so readers don't treat the first record as the header.
_NO_HEADER = "unnamed"


def land_lines(
    lines: DataFrame, path: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write the files archived in ``lines`` to ``path``, preserving line content and order.

    Large files are split into chunks that each start with the header, so a single large export is
    written in parallel. The output is partitioned as ``file_name=<name>/piece=<number>``.
    """
    is_header = F.col("line_no") == 1
    chunked_lines = lines.withColumn(
        "piece", F.floor(F.col("line_no") / lines_per_piece)
    )
    header = F.when(is_header & ~F.col("line").rlike(BLANK_LINE_PATTERN), F.col("line"))
    files = chunked_lines.groupBy("file_name").agg(
        F.min(header).alias("header"), F.collect_set("piece").alias("pieces")
    )
    headers = files.select(
        "file_name",
        F.explode("pieces").alias("piece"),
        F.lit(None).alias("line_no"),
        F.coalesce("header", F.lit(_NO_HEADER)).alias("line"),
    )
    (
        headers.unionByName(chunked_lines.filter(~is_header).select(headers.columns))
        .repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.mode("overwrite")
        .options(maxRecordsPerFile=0, **SUCCESS_MARKER_OPTIONS)
        .partitionBy("file_name", "piece")
        .text(path)
    )


def land_tables(spark: SparkSession, data_dir: str, *table_names: str) -> list[str]:
    """Restore each raw table to CSV files in a new landing folder, and return the folder paths."""

    def land_table(table_name: str) -> str:
        path = new_folder(spark, table_name)
        land_lines(read_table(spark, data_dir, table_name), path)
        return path

    return run_concurrently(
        spark, [partial(land_table, table_name) for table_name in table_names]
    )
