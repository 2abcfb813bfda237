"""Account analytics: ABC classification, account ownership and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialbook.functions.dates import week_start
from dialbook.functions.nulls import all_not_null
from dialbook.functions.text import spelling_key
from dialbook.operators.joins import join_lookup
from dialbook.operators.running import running_sum, with_running_aggregates
from dialbook.plans.employees import with_home_area
from dialbook.sources.tables import read_table

# A company is class A, or else B, if higher-ranked companies total less than this percentage.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank companies by descending quantity and compute their cumulative share and ABC class."""
    quantity = F.col("total_quantity")
    preceding_total = F.col("before")
    grand_total = F.col("overall")
    company_totals = (
        sales.filter("company IS NOT NULL AND quantity > 0")
        .groupBy("company")
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    running_aggs = {"ahead": running_sum(F.lit(1)), "before": running_sum(quantity)}
    ranked = with_running_aggregates(
        company_totals, [], [quantity.desc(), "company"], running_aggs
    )
    abc_class = (
        F.when(preceding_total * 100 < grand_total * CLASS_A_PERCENT, "A")
        .when(preceding_total * 100 < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.withColumn("overall", ranked.agg(F.sum(quantity)).scalar()).select(
        "company",
        quantity,
        (F.col("ahead") + 1).alias("position"),
        ((preceding_total + quantity) / grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def shared_accounts(sales: DataFrame, calls: DataFrame) -> DataFrame:
    """Return companies that multiple areas sell to, each with its top caller by sale count."""
    valid_sales = sales.filter(F.col("company").isNotNull()).select(
        "company", "caller_id"
    )
    # Bitwise NOT reverses the id order without overflow, so ties go to the lower id.
    owner_sort_key = F.struct("sales", F.bitwise_not("caller_id"), "caller_id", "area")
    return (
        with_home_area(valid_sales, calls, "inner")
        .groupBy("company", "area", "caller_id")
        .agg(F.count("*").alias("sales"))
        .groupBy("company")
        .agg(
            F.count_distinct("area").alias("areas"),
            F.count("*").alias("callers"),
            F.sum("sales").alias("sale_count"),
            F.max(owner_sort_key).alias("owner"),
        )
        .filter("areas > 1")
        .selectExpr(
            "* EXCEPT (owner)",
            "owner.caller_id AS owner_id",
            "owner.area AS owner_area",
            "owner.sales / sale_count AS owner_share",
        )
    )


def weekly_cohorts(sales: DataFrame, historical_sales: DataFrame) -> DataFrame:
    """Group companies into cohorts by first UTC purchase week and count buyers ``weeks_later``.

    Both windows run over one row per week, regardless of how often a company buys.

    :param historical_sales: earlier, undated sales. Their companies are not counted as new, and a
        sale that reuses one of their ids is treated as a correction and excluded.
    """
    week = F.col("week")
    first_week = F.col("first_week")
    company_key = spelling_key(F.col("company")).alias("company")
    dated_sales = sales.filter(all_not_null(["company", "sold_at"]))
    dated_sales = dated_sales.select(
        "id", company_key, week_start("sold_at").alias("week")
    )
    cohorts = (
        join_lookup(dated_sales, historical_sales.select("id"), ["id"], "left_anti")
        .drop("id")
        .distinct()
        .join(historical_sales.select(company_key).distinct(), "company", "left_anti")
        .withColumn("first_week", F.min(week).over(Window.partitionBy("company")))
        .groupBy(
            first_week,
            (F.datediff(week, first_week) / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("companies"))
    )
    # The whole cohort buys in its first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("companies").over(Window.partitionBy(first_week))
    return cohorts.withColumn("retention", F.col("companies") / cohort_size)


def company_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify accounts as A, B or C to prioritize the largest buyers.

    Class A covers the top 80 percent of total quantity, and class B continues to 95 percent. A
    company that crosses a threshold gets the higher class. Only positive quantities are included.
    """
    return abc_classes(read_table(spark, data_dir, "employee_sales"))


def account_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose one owner for every company that more than one department sells to.

    The owner is the caller with the most sales to the company, with ties broken by lowest id.
    Callers are attributed to their home area, and sales by callers without one are excluded.
    """
    sales = read_table(spark, data_dir, "employee_sales")
    return shared_accounts(sales, read_table(spark, data_dir, "employee_calls"))


def company_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new buyers.

    A company's cohort is the week of its first sale in the feed; companies in the stored sales are
    excluded. Name matching ignores case, spaces, periods and commas. ``retention`` is the share of
    a cohort that buys ``weeks_later``. Weeks with no purchases from the cohort are omitted.
    """
    table_names = ("sales_feed", "employee_sales")
    return weekly_cohorts(*[read_table(spark, data_dir, name) for name in table_names])
