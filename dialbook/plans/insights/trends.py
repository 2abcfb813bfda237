"""Department trends derived from shift reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialbook.functions.dates import week_start
from dialbook.functions.nulls import all_not_null
from dialbook.operators.timelines import join_as_of
from dialbook.plans.employees import with_home_area
from dialbook.sources.tables import read_table


def weekly_success(reports: DataFrame) -> DataFrame:
    """Compute current, previous-week and rolling four-week success ratios per area and UTC week."""
    count_columns = ["calls_made", "calls_successful"]
    weekly_totals = (
        reports.filter(all_not_null(["shift_start", *count_columns]))
        .select(
            "report_id",
            "area",
            week_start("shift_start").alias("week_start"),
            *count_columns
        )
        .distinct()
        .groupBy("area", "week_start")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
    window = Window.partitionBy("area").orderBy(F.unix_date("week_start"))

    def ratio_over_weeks(start_offset: int, end_offset: int) -> Column:
        frame = window.rangeBetween(7 * start_offset, 7 * end_offset)
        return F.try_divide(
            F.sum("calls_successful").over(frame), F.sum("calls_made").over(frame)
        )

    return weekly_totals.select(
        "*",
        F.try_divide("calls_successful", "calls_made").alias("success_ratio"),
        ratio_over_weeks(-1, -1).alias("previous_ratio"),
        ratio_over_weeks(-3, 0).alias("four_week_ratio"),
    )


def attribute_sales(
    sales: DataFrame, reports: DataFrame, calls: DataFrame
) -> DataFrame:
    """Attribute each distinct sale to the area of its caller's latest shift as of the sale time.

    If no shift had started by then, ``report_id`` is null and the caller's home area is used.
    """
    columns = ["id", "caller_id", "sold_at", "quantity"]
    shifts = (
        reports.filter(F.col("area").isNotNull())
        .selectExpr(
            "id AS caller_id",
            "shift_start AS sold_at",
            "area AS shift_area",
            "report_id",
        )
        .distinct()
    )
    distinct_sales = sales.select(columns).distinct()
    sales_with_shift = join_as_of(
        distinct_sales, shifts, "caller_id", "sold_at", "report_id"
    )
    area = F.coalesce("shift_area", "area").alias("area")
    return with_home_area(sales_with_shift, calls).select(*columns, area, "report_id")


def weekly_success_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly trend in each department's call success ratio.

    Returns one row per area and week with shifts. Reports are deduplicated and assigned to the week
    in which their shift started, even if they arrive late.
    """
    return weekly_success(read_table(spark, data_dir, "calls_feed"))


def sales_by_area_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sale in the feed to its caller's department at the time of the sale.

    Historical sales shouldn't be reassigned when an employee changes departments. Returns one row
    per distinct sale, with the ``report_id`` of the shift that determined its area.
    """
    tables = ("sales_feed", "calls_feed", "employee_calls")
    return attribute_sales(*[read_table(spark, data_dir, name) for name in tables])
