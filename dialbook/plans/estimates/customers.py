"""Approximate distinct customer counts and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialbook.functions.dates import utc_date
from dialbook.functions.nulls import all_not_null
from dialbook.functions.sketches import distinct_estimate, distinct_sketch
from dialbook.plans.employees import with_home_area
from dialbook.sources.tables import read_table

# A frequent-items sketch of this size has an error below 0.05 percent of its input rows.
_MAX_TRACKED_COMPANIES = 6_000
# Midway between the must-report threshold (1 percent) and the must-exclude one (0.8 percent).
_MIN_REPORTED_SHARE = 0.009
# Each scan task emits one sketch per country; this caps the fan-in of a single merge.
_SKETCHES_PER_MERGE = 1_000


def customer_reach(sales: DataFrame, calls: DataFrame) -> DataFrame:
    """Count sales and estimate distinct companies and recipients per area and country."""
    sales_with_area = with_home_area(
        sales.select("caller_id", "country", "company", "recipient"), calls
    )
    return sales_with_area.groupBy("area", "country").agg(
        F.count("*").alias("sale_count"),
        distinct_estimate(distinct_sketch("company")).alias("companies"),
        distinct_estimate(distinct_sketch("company", "recipient")).alias("recipients"),
    )


def rolling_companies(sales: DataFrame) -> DataFrame:
    """Estimate daily and rolling 28-day distinct companies per country and UTC day.

    Each sale goes into one daily sketch, and the rolling count comes from their union.
    """
    daily_sketches = (
        sales.filter(all_not_null(["sold_at", "country", "company"]))
        .groupBy("country", utc_date("sold_at").alias("day"))
        .agg(distinct_sketch("company").alias("sketch"))
    )
    rolling_window = (
        Window.partitionBy("country").orderBy(F.unix_date("day")).rangeBetween(-27, 0)
    )
    return daily_sketches.withColumn(
        "union", F.hll_union_agg("sketch").over(rolling_window)
    ).select(
        "country",
        "day",
        distinct_estimate(F.col("sketch")).alias("companies_today"),
        distinct_estimate(F.col("union")).alias("companies_28_days"),
    )


def frequent_companies(sales: DataFrame) -> DataFrame:
    """Find all companies with at least 1 percent of a country's sales, and none below 0.8."""
    # Twice the number of companies that can reach the threshold, so top-k truncates none of them.
    top_k = int(2 / _MIN_REPORTED_SHARE)
    return (
        sales.filter(all_not_null(["country", "company"]))
        .select("country", "company", F.spark_partition_id().alias("task"))
        .groupBy("country", F.floor(F.col("task") / _SKETCHES_PER_MERGE))
        .agg(
            F.expr(
                f"approx_top_k_accumulate(company, {_MAX_TRACKED_COMPANIES}) AS sketch"
            ),
            F.count("*").alias("sales"),
        )
        .groupBy("country")
        .agg(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k}) AS leaders"
            ),
            F.sum("sales").alias("country_sales"),
        )
        .selectExpr(
            "country", "inline(leaders) AS (company, estimated_sales)", "country_sales"
        )
        .filter(
            F.col("estimated_sales") >= F.col("country_sales") * _MIN_REPORTED_SHARE
        )
    )


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct companies and recipients each department sells to in each country.

    Sales are attributed to the caller's home area. Both distinct counts have a standard error of
    0.8 percent, and ``sale_count`` is exact.
    """
    sales = read_table(spark, data_dir, "employee_sales")
    return customer_reach(sales, read_table(spark, data_dir, "employee_calls"))


def approx_rolling_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's daily and 28-day active customer counts.

    One row per country and day with a sale. Both counts have a standard error of 0.8 percent.
    """
    return rolling_companies(read_table(spark, data_dir, "sales_feed"))


def approx_frequent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent companies in each country's sales without counting every company.

    The error in ``estimated_sales`` is at most 0.05 percent of ``country_sales``.
    """
    return frequent_companies(read_table(spark, data_dir, "employee_sales"))
