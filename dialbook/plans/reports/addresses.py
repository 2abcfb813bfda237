"""Mailing list report for employee gifts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.addresses import remove_zip_code, extract_zip_code
from dialbook.operators.columns import filter_by_values
from dialbook.plans.employees import join_employees
from dialbook.plans.reports import delivery
from dialbook.sources.tables import read_employees


def address_and_zip_code(separator: str = "") -> list[Column]:
    """Split ``address`` into the report's ``address`` and ``zip_code`` columns."""
    address = F.col("address")
    address_without_zip = remove_zip_code(address, separator)
    return [
        address_without_zip.alias("address"),
        extract_zip_code(address).alias("zip_code"),
    ]


def address_list(
    calls: DataFrame,
    personal: DataFrame,
    area: str | list[str] = "Marketing",
    separator: str = "",
) -> DataFrame:
    """Return the address and zip code of each joined employee row in ``area``, keeping duplicates.

    :param separator: text placed between street and town after the zip code is removed.
    """
    employee_ids = filter_by_values(calls, "area", area).select("id")
    employees = join_employees(employee_ids, personal.select("id", "address"))
    return employees.select(address_and_zip_code(separator))


def marketing_address_info(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    area: str = "Marketing",
    separator: str = "",
) -> DataFrame:
    """Write the gift mailing list for Marketing employees.

    Writes one row per joined employee row to ``marketing_address_info``. The zip code is extracted
    into its own column, which is empty if the address has none and null if the address is null.
    """
    report = address_list(*read_employees(spark, data_dir), area, separator)
    return delivery.MARKETING_ADDRESSES.write(report, output_dir)
