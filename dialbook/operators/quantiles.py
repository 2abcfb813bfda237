"""Exact per-group quantiles, computed without collecting a group's values into one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialbook.operators.joins import join_summary
from dialbook.operators.running import running_sum, with_running_aggregates


def cumulative_histogram(
    df: DataFrame, group_col: str, value_col: str, weight: Column
) -> DataFrame:
    """Return cumulative counts, with one row per group and distinct non-null value.

    :param weight: the number of observations each row represents.
    :return: the group and value, the number of observations ``equal`` to and ``below`` the value,
        and the group's ``size`` and ``mean``.
    """
    histogram = df.groupBy(group_col, value_col).agg(F.sum(weight).alias("equal"))
    cumulative = with_running_aggregates(
        histogram, [group_col], [value_col], {"below": running_sum(F.col("equal"))}
    )
    group_stats = cumulative.groupBy(group_col).agg(
        F.sum("equal").alias("size"),
        (
            F.sum(F.col(value_col).cast("double") * F.col("equal")) / F.sum("equal")
        ).alias("mean"),
    )
    return join_summary(cumulative, group_stats, [group_col])


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a :func:`cumulative_histogram` to the value at rank ``ceil(percent% * size)``."""
    return F.min(
        F.when(F.expr(f"100 * (below + equal) >= {percent} * size"), F.col(value_col))
    )
