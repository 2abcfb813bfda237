"""CSV exports: UTF-8 with a header, quotes escaped by doubling, and nulls as empty fields."""

import csv
import io
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialbook.functions.numbers import format_plain_decimal
from dialbook.session import materialize_shuffles
from dialbook.sources.files import Draft, Folder

_DIALECT = {
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PART_NAME = re.compile(r"part-(\d+)-")

# Multiline CSV files aren't splittable on read, so cap the size of each export file.
RECORDS_PER_EXPORT_FILE = 2_000_000
# Sorted reports are bounded in size, so up to this many partitions are written by a single task.
SINGLE_WRITER_PARTITIONS = 16


def _write(df: DataFrame, path: str, **options: object) -> None:
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    formatted = df.withColumns(
        {name: format_plain_decimal(F.col(name)) for name in double_columns}
    )
    formatted.write.mode("overwrite").options(**_DIALECT, **options).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the folder at ``path`` with ``df`` as CSV, capping the records per file."""
    _write(df, path, header=True, maxRecordsPerFile=RECORDS_PER_EXPORT_FILE)


def write_single_csv(
    df: DataFrame, path: str, file_name: str, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Write ``df`` as a single CSV file in the folder at ``path``, and return the DataFrame.

    Rows are always computed in parallel and aren't staged elsewhere. An unsorted report can be
    arbitrarily large, so its partitions are written in parallel if the file system supports
    concatenation; otherwise a single task streams the computed rows to the file. An existing file
    is replaced only once the new one is complete.

    :param order_by: use only for reports of bounded size, since one task may have to sort them.
    """
    df = materialize_shuffles(df)
    num_partitions = df.rdd.getNumPartitions()
    multipart_threshold = SINGLE_WRITER_PARTITIONS if order_by else 1
    with Draft(df.sparkSession, path) as staging_dir:
        if num_partitions > multipart_threshold and staging_dir.can_join():
            staged_file = _write_multipart(df, staging_dir, order_by)
        else:
            staged_file = _write_single_partition(
                df if num_partitions == 1 else df.repartition(1), staging_dir, order_by
            )
        staging_dir.publish(staged_file, file_name)
    return df


def _write_multipart(
    df: DataFrame, staging_dir: Draft, order_by: Sequence[Column | str]
) -> str:
    _write(
        df.orderBy(*order_by) if order_by else df,
        staging_dir.path,
        header=False,
        maxRecordsPerFile=0,
    )
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    staging_dir.write("header", header.getvalue())
    staging_dir.join(["header", *_parts(staging_dir)], "whole")
    return "whole"


def _write_single_partition(
    df: DataFrame, staging_dir: Draft, order_by: Sequence[Column | str]
) -> str:
    sorted_df = df.sortWithinPartitions(*order_by) if order_by else df
    _write(sorted_df, staging_dir.path, header=True, maxRecordsPerFile=0)
    (part_file,) = _parts(staging_dir)
    return part_file


def _parts(folder: Folder) -> list[str]:
    part_matches = filter(None, map(_PART_NAME.match, folder.names()))
    return [
        match.string for match in sorted(part_matches, key=lambda match: int(match[1]))
    ]


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by this module. Empty strings are read as null."""
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, header=True, multiLine=True)
        .csv(path)
    )
