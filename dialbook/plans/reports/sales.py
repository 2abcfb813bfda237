"""Management reports on sales transactions: products and salespeople by country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialbook.functions.nulls import all_not_null
from dialbook.operators.columns import filter_by_values
from dialbook.operators.joins import join_lookup, join_summary
from dialbook.operators.ranking import first_row_per_group, filter_top_ranks
from dialbook.plans.employees import caller_areas
from dialbook.plans.reports import delivery
from dialbook.sources.tables import read_table


def filter_product_sales(sales: DataFrame, country: str | list[str]) -> DataFrame:
    """Return the sales in ``country`` with a non-null caller, product and quantity."""
    has_required_fields = all_not_null(["caller_id", "product_sold", "quantity"])
    return filter_by_values(sales, "country", country).filter(has_required_fields)


def product_totals_per_area(sales: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute ``total_quantity`` per area and product. A sale counts in all its caller's areas."""
    line_items = sales.select("caller_id", "product_sold", "quantity")
    return (
        join_lookup(line_items, caller_areas(calls), ["caller_id"])
        .groupBy("area", "product_sold")
        .agg(F.sum("quantity").alias("total_quantity"))
    )


def top_products(
    sales: DataFrame,
    calls: DataFrame,
    country: str | list[str] = "Netherlands",
    ranks: int = 3,
) -> DataFrame:
    """Return each area's best-selling products in ``country``. Ties share a rank."""
    totals = product_totals_per_area(filter_product_sales(sales, country), calls)
    return filter_top_ranks(totals, ["area"], "total_quantity", ranks)


def country_champions(sales: DataFrame, personal: DataFrame) -> DataFrame:
    """Return each country's top seller by quantity, among callers present in ``personal``.

    Ties are broken by lowest id. Names are joined after ranking to keep them out of large shuffles.
    """
    employees = personal.select(F.col("id").alias("caller_id"), "name")
    totals = (
        sales.filter(all_not_null(["country", "quantity"]))
        .groupBy("country", "caller_id")
        .agg(F.sum("quantity").alias("total_quantity"))
        .join(employees.select("caller_id").distinct(), "caller_id")
    )
    top_callers = first_row_per_group(
        totals, ["country"], [F.desc("total_quantity"), "caller_id"]
    )
    return (
        join_summary(employees, top_callers, ["caller_id"])
        .groupBy("country", "caller_id", "total_quantity")
        .agg(F.min("name").alias("name"))
        .select("country", "caller_id", "name", "total_quantity")
    )


def product_shares(sales: DataFrame) -> DataFrame:
    """Compute each product's quantity per country and its ``share`` of the country total."""
    totals = (
        sales.filter(F.col("quantity").isNotNull())
        .groupBy("country", "product_sold")
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    country_total = F.sum("total_quantity").over(Window.partitionBy("country"))
    return totals.withColumn("share", F.try_divide("total_quantity", country_total))


def top_3_most_sold_per_department_netherlands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = "Netherlands",
) -> DataFrame:
    """Write each department's three best-selling products in ``country``.

    Products are ranked by total quantity, including returns, and ties share a ``rank``. The
    country must match exactly. The output folder has the same name as this job.
    """
    sales = read_table(spark, data_dir, "employee_sales")
    report_df = top_products(
        sales, read_table(spark, data_dir, "employee_calls"), country
    )
    return delivery.TOP_PRODUCTS.write(report_df, output_dir)


def best_salesperson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of the employee who sold the most units in each country.

    ``best_salesperson`` contains one row per country. Callers without personal data are excluded.
    """
    sales = read_table(spark, data_dir, "employee_sales")
    report_df = country_champions(
        sales, read_table(spark, data_dir, "employee_personal")
    )
    return delivery.BEST_SALESPERSON.write(report_df, output_dir)


def product_share_by_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each country's product mix to show where demand differs.

    ``extra_insight_two`` contains one row per country and product, including null keys. A
    country's shares sum to 1, or are null if its total quantity is zero.
    """
    report_df = product_shares(read_table(spark, data_dir, "employee_sales"))
    return delivery.PRODUCT_SHARES.write(report_df, output_dir)
