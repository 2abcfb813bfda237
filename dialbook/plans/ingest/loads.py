"""Load raw CSV files into typed tables. No records are dropped, and reruns overwrite the table."""

from pyspark.sql import DataFrame, SparkSession

from dialbook.sources import schemas
from dialbook.sources.csv_input import read_by_name, read_by_position
from dialbook.sources.landing import land_tables
from dialbook.sources.tables import write_table
from dialbook.workspace import output_root


def load_calls_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the offices' call count files into the typed table ``loaded_calls``.

    Fields are mapped by position. An unparseable count such as 'n/a' becomes null, and the record
    is kept.
    """
    (path,) = land_tables(spark, data_dir, "calls_csv")
    records = read_by_position(spark.read, path, schemas.CALLS)
    return write_table(records, f"{output_root(spark, output_dir)}/loaded_calls")


def load_personal_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the offices' personal data files into the typed table ``loaded_personal``.

    Fields are mapped by position. Quoted names and addresses are preserved verbatim, and an
    unparseable amount such as '12,50' becomes null.
    """
    (path,) = land_tables(spark, data_dir, "personal_csv")
    records = read_by_position(spark.read, path, schemas.PERSONAL)
    return write_table(records, f"{output_root(spark, output_dir)}/loaded_personal")


def load_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the offices' sales files into the typed table ``loaded_sales``.

    Column order varies by office, so fields are mapped by name using each file's header.
    Missing columns are filled with null, and unknown columns are dropped.
    """
    (path,) = land_tables(spark, data_dir, "sales_csv")
    records = read_by_name(spark, path, schemas.SALES)
    return write_table(records, f"{output_root(spark, output_dir)}/loaded_sales")
