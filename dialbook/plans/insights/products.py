"""Product sales analytics by area, country and age band, and quantity outlier detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialbook.functions.nulls import all_not_null
from dialbook.functions.numbers import total
from dialbook.operators.joins import join_summary
from dialbook.operators.quantiles import cumulative_histogram, percentile
from dialbook.operators.ranking import filter_top_ranks
from dialbook.operators.skew import preaggregate_hot_keys
from dialbook.plans.employees import with_home_area
from dialbook.sources.tables import read_table

MAIN_COUNTRIES = ("Netherlands", "Belgium", "Germany", "France")
MAX_AGE = 120


def build_sales_cube(sales: DataFrame, calls: DataFrame) -> DataFrame:
    """Build a cube of sale count, quantity and distinct callers over area, country and product.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for area, 2 for country and 1 for product.
    Sales are shuffled once, by caller, to join the area and flag each caller's first row in every
    group. Each caller has one area, so the flags sum to the distinct caller count at every level.
    """
    dimensions = ["country", "product_sold"]
    measures = ["sale_count", "total_quantity"]
    facts = sales.selectExpr(
        "caller_id", *dimensions, "1L AS sale_count", "quantity AS total_quantity"
    )
    first_row_flags = _first_caller_row_flags()
    flagged = preaggregate_hot_keys(facts, ["caller_id"], measures).withColumns(
        first_row_flags
    )
    sums = [total(name).alias(name) for name in measures]
    level = F.grouping_id().cast("int")
    caller_count = F.coalesce(
        *[F.when(level % 4 == n, F.sum(name)) for n, name in enumerate(first_row_flags)]
    )
    return (
        with_home_area(flagged, calls, is_even=True)
        .groupBy("area", *dimensions)
        .agg(*sums, *[F.count_if(name).alias(name) for name in first_row_flags])
        .cube("area", *dimensions)
        .agg(level.alias("level"), *sums, caller_count.alias("callers"))
        .select("level", "area", *dimensions, *measures, "callers")
    )


def _first_caller_row_flags() -> dict[str, Column]:
    """Return flags for each non-null caller's first row per group, for levels 0 to 3 in order."""
    caller_window = Window.partitionBy("caller_id").orderBy("product_sold", "country")
    caller_changed, product_changed, country_changed = (
        ~F.lag(name).over(caller_window).eqNullSafe(F.col(name))
        for name in ("caller_id", "product_sold", "country")
    )
    # Each caller has few countries, so collecting them into a set is cheaper than a second sort.
    preceding = caller_window.rowsBetween(Window.unboundedPreceding, -1)
    country = F.col("country")
    seen_null = F.count("*").over(preceding) > F.count(country).over(preceding)
    seen_country = F.array_contains(F.collect_set(country).over(preceding), country)
    flags = {
        "first_in_cell": caller_changed | product_changed | country_changed,
        "first_in_country": ~F.when(country.isNull(), seen_null).otherwise(
            seen_country
        ),
        "first_of_product": caller_changed | product_changed,
        "first_of_all": caller_changed,
    }
    return {
        name: F.col("caller_id").isNotNull() & is_first
        for name, is_first in flags.items()
    }


def quantities_by_country(
    sales: DataFrame, countries: Sequence[str] = MAIN_COUNTRIES
) -> DataFrame:
    """Pivot product quantities into columns for each of ``countries``, all others and the total."""
    country = F.col("country")
    quantity = F.col("quantity")
    pivot_cols = [
        total(F.when(country == name, quantity)).alias(name.lower())
        for name in countries
    ]
    return sales.groupBy("product_sold").agg(
        *pivot_cols,
        total(F.when(country.isin(*countries), 0).otherwise(quantity)).alias(
            "other_countries"
        ),
        total(quantity).alias("total_quantity"),
    )


def top_products_by_age(sales: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return the top products per country and 10-year age band; invalid ages get a null band.

    Counting distinct ``recipients`` shuffles their names, so it is limited to the top products.
    """
    age = F.col("age")
    group_cols = ["country", "age_band", "product_sold"]
    valid_sales = sales.filter(
        all_not_null(["country", "product_sold", "quantity"])
    ).withColumn(
        "age_band", F.when(age.between(0, MAX_AGE), age - age % 10).cast("int")
    )
    totals = valid_sales.groupBy(group_cols).agg(
        F.sum("quantity").alias("total_quantity")
    )
    top_products = filter_top_ranks(
        totals, ["country", "age_band"], "total_quantity", max_rank
    )
    return (
        join_summary(
            valid_sales.select(*group_cols, "company", "recipient"),
            top_products,
            group_cols,
        )
        .groupBy(top_products.columns)
        .agg(F.count_distinct("company", "recipient").alias("recipients"))
        .select(*group_cols, "total_quantity", "recipients", "rank")
    )


def find_quantity_outliers(sales: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return sales with a quantity over ``iqr_multiplier`` IQRs outside the product's quartiles."""
    valid_sales = sales.filter(all_not_null(["product_sold", "quantity"])).select(
        "id", "caller_id", "product_sold", "quantity"
    )
    quartiles = (
        cumulative_histogram(valid_sales, "product_sold", "quantity", F.lit(1))
        .groupBy("product_sold")
        .agg(
            percentile("quantity", 25).alias("q1"),
            percentile("quantity", 75).alias("q3"),
        )
    )
    quantity = F.col("quantity")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = (q3 - q1) * iqr_multiplier
    direction = F.when(quantity > q3 + margin, "high").when(
        quantity < q1 - margin, "low"
    )
    flagged = join_summary(valid_sales, quartiles, ["product_sold"]).withColumn(
        "direction", direction
    )
    return flagged.filter(F.col("direction").isNotNull())


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute all sales subtotals by department, country and product, for dashboards.

    Each sale is counted once, in its caller's home area. ``level`` distinguishes a rolled-up
    dimension from a null value in the data.
    """
    sales = read_table(spark, data_dir, "employee_sales")
    return build_sales_cube(sales, read_table(spark, data_dir, "employee_calls"))


def product_country_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot quantities into one row per product and one column per main market.

    All other countries, including misspellings and nulls, share one column. Empty cells are 0.
    """
    return quantities_by_country(read_table(spark, data_dir, "employee_sales"))


def age_band_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by recipient country and 10-year age band, so callers know what to offer first.

    Returns the top three ranks by quantity, including ties, with distinct recipient counts.
    """
    return top_products_by_age(read_table(spark, data_dir, "employee_sales"))


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with outlier quantities, since a single outlier can distort a ranking.

    Each row includes its product's exact quartiles and a ``direction`` of 'high' or 'low'.
    """
    return find_quantity_outliers(read_table(spark, data_dir, "employee_sales"))
