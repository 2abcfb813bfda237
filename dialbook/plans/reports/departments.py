"""Sales and call totals per department."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.numbers import format_money, format_percent, rounded_amount
from dialbook.plans.employees import amounts_per_id, area_totals
from dialbook.plans.reports import delivery
from dialbook.sources.tables import read_employees


def breakdown(calls: DataFrame, personal: DataFrame) -> DataFrame:
    """Return each area's totals and overall call success percentage."""
    successful = F.col("calls_successful")
    made = F.col("calls_made")
    return area_totals(calls, amounts_per_id(personal)).select(
        "area",
        rounded_amount(F.col("amount"), F.col("excess")).alias("total_sales_amount"),
        successful.cast("double").alias("total_calls_successful"),
        made.cast("double").alias("total_calls_made"),
        format_percent(successful, made, short=True).alias("percentage_successful"),
    )


def build_formatted_breakdown(calls: DataFrame, personal: DataFrame) -> DataFrame:
    """Format sales and success percentage per area, and add a grand total row (``is_total``)."""
    measures = ["amount", "excess", "calls_made", "calls_successful"]
    areas = area_totals(calls, amounts_per_id(personal)).select("area", *measures)
    grand_total = areas.agg(
        F.lit(None).alias("area"), *[F.sum(name).alias(name) for name in measures]
    )
    combined = areas.withColumn("is_total", F.lit(False)).unionByName(
        grand_total.withColumn("is_total", F.lit(True))
    )
    percentage = format_percent(F.col("calls_successful"), F.col("calls_made"))
    return combined.select(
        "is_total",
        "area",
        format_money(F.col("amount"), F.col("excess")).alias("total_sales"),
        percentage.alias("percentage_successful"),
    )


def value_of_a_success(calls: DataFrame, personal: DataFrame) -> DataFrame:
    """Compute each area's sales amount per successful call."""
    totals = area_totals(calls, amounts_per_id(personal)).select(
        "area",
        rounded_amount(F.col("amount"), F.col("excess")).alias("total_sales_amount"),
        F.col("calls_successful").cast("bigint").alias("total_calls_successful"),
    )
    sales_per_success = F.try_divide("total_sales_amount", "total_calls_successful")
    return totals.withColumn("sales_per_success", sales_per_success)


def department_breakdown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales amount, call counts and success percentage used to compare departments.

    Writes one row per area to ``department_breakdown``. The percentage is computed over all of the
    area's calls, not averaged over its employees. Each sum ignores nulls independently.
    """
    report = breakdown(*read_employees(spark, data_dir))
    return delivery.DEPARTMENT_BREAKDOWN.write(report, output_dir)


def department_breakdown_readable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the department metrics for presentation, and add a grand total.

    Amounts are formatted as '12,345,678.50' and percentages as '68.50%'. ``is_total`` distinguishes
    the grand total row from the row for employees with a null area.
    """
    return build_formatted_breakdown(*read_employees(spark, data_dir))


def sales_per_successful_call(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales amount per successful call for each department.

    Writes one row per area to ``extra_insight_one``. The value is null if no calls succeeded.
    """
    report = value_of_a_success(*read_employees(spark, data_dir))
    return delivery.SALES_PER_SUCCESS.write(report, output_dir)
