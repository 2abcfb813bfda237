"""Employee performance metrics, both individual and relative to the department."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.numbers import overflow_amount, to_money, rounded_ratio, total
from dialbook.operators.joins import join_lookup, join_summary
from dialbook.operators.quantiles import cumulative_histogram, percentile
from dialbook.operators.ranking import with_ranks
from dialbook.plans.employees import (
    join_employees,
    collect_employee_ids,
    success_ratio,
    weighted_amounts,
)
from dialbook.sources.tables import read_employees, read_table


def ratios_against_area(calls: DataFrame) -> DataFrame:
    """Add each row's success ratio, its area's overall ratio, and an ``above_area`` flag."""
    area_ratio = rounded_ratio(F.sum("calls_successful"), F.sum("calls_made"))
    area_ratios = calls.groupBy("area").agg(area_ratio.alias("area_ratio"))
    joined = join_summary(
        calls.withColumn("success_ratio", success_ratio()), area_ratios, ["area"]
    )
    return joined.withColumn("above_area", F.col("success_ratio") > F.col("area_ratio"))


def leaderboard(calls: DataFrame, personal: DataFrame) -> DataFrame:
    """Compute overall rank, area rank and decile for joined employee rows with a sales amount."""
    amounts = personal.filter("sales_amount IS NOT NULL").select(
        "id", "name", "sales_amount"
    )
    employees = join_employees(calls.select("id", "area"), amounts)
    return with_ranks(employees, "sales_amount", "area").selectExpr(
        *employees.columns,
        "overall_rank",
        "group_rank AS area_rank",
        "int(1 + 10 * (overall_rank - 1) div ranked_rows) AS decile",
    )


def scorecards(calls: DataFrame, personal: DataFrame, sales: DataFrame) -> DataFrame:
    """Add sale count, total quantity, company count and top product to each joined employee row."""
    sales = sales.drop("id").withColumnRenamed("caller_id", "id")
    product = F.col("product_sold")
    quantity = F.col("quantity")
    top_product = F.min(F.when(product.isNotNull(), F.struct(-quantity, product)))
    by_product = (
        sales.groupBy("id", product)
        .agg(F.count("*").alias("sales"), total(quantity).alias("quantity"))
        .groupBy("id")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.sum(quantity).alias("total_quantity"),
            top_product["product_sold"].alias("top_product"),
        )
    )
    by_company = sales.groupBy("id").agg(F.count_distinct("company").alias("companies"))
    employees = join_employees(calls, personal.drop("address"))
    ids = collect_employee_ids(calls, personal)
    joined = join_lookup(
        employees, by_product.join(by_company, "id"), ["id"], "left", keys_from=ids
    )
    counts = [
        F.zeroifnull(c).alias(c) for c in ("sale_count", "total_quantity", "companies")
    ]
    employee_columns = [
        "id",
        "area",
        "name",
        "calls_made",
        "calls_successful",
        "sales_amount",
    ]
    return joined.select(*employee_columns, *counts, "top_product")


def amount_distribution(calls: DataFrame, personal: DataFrame) -> DataFrame:
    """Compute the sales amount mean, standard deviation, exact percentiles and Gini per area.

    The Gini coefficient is computed without a self-join: in the sum of pairwise differences, each
    amount is added once for every smaller amount and subtracted once for every larger one.
    """
    amount = F.col("sales_amount")
    freq = F.col("equal")
    size = F.col("size")
    weighted = weighted_amounts(calls, personal)
    histogram = cumulative_histogram(weighted, "area", "sales_amount", F.col("pairs"))

    exact_sum = F.sum(to_money(amount) * freq).cast("double") + total(
        overflow_amount(amount) * freq
    )
    pairwise_diff_sum = F.sum(amount * freq * (F.col("below") * 2 + freq - size))
    return (
        histogram.groupBy("area", size, "mean")
        .agg(
            F.sqrt(F.sum((amount - F.col("mean")) ** 2 * freq) / size).alias("std_dev"),
            *[percentile("sales_amount", p).alias(f"p{p}") for p in (25, 50, 75, 99)],
            F.when(exact_sum > 0, pairwise_diff_sum / exact_sum / size).alias("gini"),
        )
        .withColumnRenamed("size", "employees")
    )


def employee_success_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's call success ratio with their department's overall ratio.

    Every call-count row is kept. Both ratios are rounded to two places before they are compared.
    """
    return ratios_against_area(read_table(spark, data_dir, "employee_calls"))


def sales_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by sales amount, overall and within their area.

    Returns one row per joined calls/personal row with a non-null amount. Ties share the same ranks
    and ``decile``. Decile 1 is the best.
    """
    return leaderboard(*read_employees(spark, data_dir))


def employee_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employee's calls, sales amount and sales for performance reviews.

    Returns one row per joined calls/personal row, with zero counts for employees without sales.
    ``top_product`` is the product with the largest quantity, with ties broken by code point order.
    """
    sales = read_table(spark, data_dir, "employee_sales")
    return scorecards(*read_employees(spark, data_dir), sales)


def sales_amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly sales amounts are distributed within each department.

    Returns one row per area, computed over joined employee rows with a non-null amount. Percentiles
    are observed values, without interpolation. ``gini`` is null unless the mean is positive.
    """
    return amount_distribution(*read_employees(spark, data_dir))
