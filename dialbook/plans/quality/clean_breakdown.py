"""Measure the impact of invalid employee data on the department breakdown."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.numbers import rounded_amount, rounded_percentage
from dialbook.operators.spellings import canonicalize_spellings
from dialbook.plans.employees import amounts_per_id, area_totals
from dialbook.plans.quality.validation import (
    call_rules,
    personal_rules,
    filter_valid_rows,
)
from dialbook.sources.tables import read_employees
from dialbook.workspace import stage


def compare_breakdowns(calls: DataFrame, personal: DataFrame) -> DataFrame:
    """Return the ``reported_`` and ``clean_`` metrics per area, with their differences."""
    valid_calls = filter_valid_rows(
        canonicalize_spellings(calls, "area"),
        call_rules(),
        calls.columns,
        ids_from=calls,
    )
    valid_personal = filter_valid_rows(
        personal, personal_rules(), ["id", "sales_amount"]
    )
    reported = _compute_area_metrics(calls, personal, "reported")
    clean = _compute_area_metrics(stage(valid_calls), valid_personal, "clean")
    return reported.join(
        clean, F.expr("reported_area <=> clean_area"), "full"
    ).selectExpr(
        "coalesce(reported_area, clean_area) AS area",
        "* EXCEPT (reported_area, clean_area)",
        "round(clean_sales_amount - reported_sales_amount, 2) AS sales_difference",
        "round(clean_percentage - reported_percentage, 2) AS percentage_difference",
    )


def _compute_area_metrics(
    calls: DataFrame, personal: DataFrame, prefix: str
) -> DataFrame:
    successful = F.col("calls_successful")
    made = F.col("calls_made")
    return area_totals(calls, amounts_per_id(personal)).select(
        F.col("area").alias(f"{prefix}_area"),
        rounded_amount(F.col("amount"), F.col("excess")).alias(
            f"{prefix}_sales_amount"
        ),
        successful.try_cast("bigint").alias(f"{prefix}_calls_successful"),
        made.try_cast("bigint").alias(f"{prefix}_calls_made"),
        rounded_percentage(successful, made)
        .cast("double")
        .alias(f"{prefix}_percentage"),
    )


def clean_department_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the department breakdown of the clean data with the reported one.

    The clean data includes only employees whose rows in both tables pass every rule of
    ``validate_employees``, grouped by canonical area spelling. An area missing from one side has
    nulls on that side. Differences are clean minus reported, after rounding.
    """
    return compare_breakdowns(*read_employees(spark, data_dir))
