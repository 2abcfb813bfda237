"""Employee transformations shared across jobs.

Ids should be unique, but the data contains duplicates. A *pair* is a call-count row joined to a
personal row on id, so an id with m rows in one table and n in the other has m times n pairs. Totals
over pairs are computed by multiplying counts, which avoids the many-to-many join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialbook.functions.numbers import overflow_amount, to_money, rounded_ratio
from dialbook.operators.joins import join_lookup, join_many_to_many


def join_employees(calls: DataFrame, personal: DataFrame) -> DataFrame:
    """Inner join calls and personal data on ``id``, dropping null and unmatched ids."""
    return join_many_to_many(calls, personal, ["id"])


def collect_employee_ids(calls: DataFrame, personal: DataFrame) -> DataFrame:
    """Union the non-null ids of both tables, with duplicates, to detect hot keys without a join."""
    return calls.select("id").union(personal.select("id")).filter("id IS NOT NULL")


def success_ratio() -> Column:
    """Return successful calls divided by calls made, to two decimals; null with no calls."""
    return rounded_ratio(F.col("calls_successful"), F.col("calls_made"))


def amounts_per_id(personal: DataFrame) -> DataFrame:
    """Return the ``personal_rows`` count and the total ``amount`` and ``excess`` per id."""
    return personal.groupBy("id").agg(
        F.count("*").alias("personal_rows"),
        F.sum(to_money(F.col("sales_amount"))).alias("amount"),
        F.sum(overflow_amount(F.col("sales_amount"))).alias("excess"),
    )


def area_totals(
    calls: DataFrame, amounts: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Count the ``pairs`` in each area and sum their ``amount``, ``excess`` and call counts.

    The sums use decimals so that an extreme count in a raw file can't overflow them.

    :param amounts: the output of :func:`amounts_per_id`.
    :param weight_col: the column holding the original row count, if ``calls`` is pre-aggregated to
        a few rows per id and has no call counts. Hot key detection is skipped in that case.
    """
    measures = {
        "pairs": F.col("personal_rows"),
        "amount": F.col("amount"),
        "excess": F.col("excess"),
    }
    if weight_col is None:
        keys_from = calls
        for name in ("calls_made", "calls_successful"):
            measures[name] = F.col(name).cast("decimal(19,0)") * F.col("personal_rows")
    else:
        keys_from = calls.limit(0)
        measures = {name: value * F.col(weight_col) for name, value in measures.items()}
    return (
        join_lookup(calls, amounts, ["id"], keys_from=keys_from)
        .groupBy("area")
        .agg(*[F.sum(value).alias(name) for name, value in measures.items()])
    )


def weighted_amounts(calls: DataFrame, personal: DataFrame) -> DataFrame:
    """Return each non-null ``sales_amount`` once per ``area`` of its id, with weight ``pairs``."""
    amounts = personal.select("id", "sales_amount").filter("sales_amount IS NOT NULL")
    weights = calls.groupBy("id", "area").agg(F.count("*").alias("pairs"))
    return join_lookup(amounts, weights, ["id"])


def caller_areas(calls: DataFrame) -> DataFrame:
    """Return the distinct ``caller_id`` and ``area`` combinations, including null areas."""
    return calls.select(F.col("id").alias("caller_id"), "area").distinct()


def with_home_area(
    sales: DataFrame, calls: DataFrame, how: str = "left", is_even: bool = False
) -> DataFrame:
    """Add each caller's minimum non-null ``area``, so that duplicate ids don't fan out sales.

    :param how: 'left' keeps the sales of callers without an area, and 'inner' drops them.
    :param is_even: true if ``sales`` isn't skewed by caller. This skips hot key detection and
        avoids reshuffling sales that are already partitioned by caller.
    """
    home_areas = (
        calls.filter(F.col("area").isNotNull())
        .groupBy(F.col("id").alias("caller_id"))
        .agg(F.min("area").alias("area"))
    )
    keys_from = sales.limit(0) if is_even else None
    return join_lookup(sales, home_areas, ["caller_id"], how, keys_from=keys_from)
