"""Read and write Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from dialbook.sources import schemas

# The marker file that Spark creates after a successful write, and the option that enables it.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a file or a folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_employees(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the call counts and personal data that most reports use."""
    return (
        read_table(spark, data_dir, "employee_calls"),
        read_table(spark, data_dir, "employee_personal"),
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
