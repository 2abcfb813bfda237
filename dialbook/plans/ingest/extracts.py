"""Joined datasets, stored for downstream jobs or exported to external consumers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.operators.columns import Renaming, filter_by_values, rename_columns
from dialbook.operators.joins import join_many_to_many
from dialbook.plans.employees import join_employees, collect_employee_ids
from dialbook.sources.csv_output import read_csv, write_csv
from dialbook.sources.tables import read_employees, read_table, write_table
from dialbook.workspace import output_root

BENELUX = ("Netherlands", "Belgium", "Luxembourg")
RECEIVER_NAMES = (
    ("id", "sale_id"),
    ("caller_id", "id"),
    ("id", "employee_id"),
    ("product_sold", "product"),
    ("name", "employee_name"),
    ("phone", "contact"),
)


def sales_and_callers(
    sales: DataFrame, calls: DataFrame, personal: DataFrame
) -> DataFrame:
    """Join each sale to all its caller's employee rows, renaming the sale's id to ``sale_id``."""
    callers = join_employees(calls, personal).withColumnRenamed("id", "caller_id")
    caller_ids = collect_employee_ids(calls, personal).toDF("caller_id")
    return join_many_to_many(
        sales.withColumnRenamed("id", "sale_id"), callers, ["caller_id"], caller_ids
    )


def country_extract(
    sales: DataFrame,
    personal: DataFrame,
    countries: str | Sequence[str],
    renaming: Renaming,
) -> DataFrame:
    """Filter sales to one or more countries, join the caller names and rename the columns."""
    filtered_sales = filter_by_values(sales, "country", countries).select(
        "id", "caller_id", "company", "country", "product_sold", "quantity"
    )
    caller_names = personal.select(F.col("id").alias("caller_id"), "name")
    return rename_columns(
        join_many_to_many(filtered_sales, caller_names, ["caller_id"]), renaming
    )


def employee_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write calls joined with personal data as a denormalized table, and read it back.

    The ``employees`` table has one row per pair of call and personal rows, with values unchanged.
    """
    employees = join_employees(*read_employees(spark, data_dir))
    return write_table(employees, f"{output_root(spark, output_dir)}/employees")


def employee_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the joined employee data as CSV for other tools, and read it back.

    Files are written to ``employee_export``. Quotes, line breaks and leading or trailing spaces
    survive the round trip. The only loss is that empty strings are read back as null.
    """
    employees = join_employees(*read_employees(spark, data_dir))
    path = f"{output_root(spark, output_dir)}/employee_export"
    write_csv(employees, path)
    return read_csv(spark, path, employees.schema)


def sales_with_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with its caller's employee data, for ad hoc analysis.

    A sale appears once per pair of its caller's call and personal rows, so it is dropped if the
    caller is missing from either table.
    """
    sales = read_table(spark, data_dir, "employee_sales")
    return sales_and_callers(sales, *read_employees(spark, data_dir))


def renamed_country_extract(
    spark: SparkSession,
    data_dir: str,
    countries: str | Sequence[str] = BENELUX,
    renaming: Renaming = RECEIVER_NAMES,
) -> DataFrame:
    """Extract the sales for the given countries, using a partner's column names.

    Each sale appears once per personal row of its caller, with that row's name.

    :param countries: one or more country names, matched exactly.
    :param renaming: old and new column names, applied in order; see :func:`rename_columns`.
    """
    sales = read_table(spark, data_dir, "employee_sales")
    personal = read_table(spark, data_dir, "employee_personal")
    return country_extract(sales, personal, countries, renaming)
