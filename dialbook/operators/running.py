"""Running sums, maxima and last values over groups too large for a single task."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dialbook.workspace import materialize


class RunningAggregate(NamedTuple):
    """An aggregate over consecutive rows that can be merged from partial results.

    :param aggregate: aggregates values, or partial aggregates, in order.
    :param combine: merges the partial aggregates of two consecutive ranges, earlier one first.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec) -> Column:
        """Return the aggregate evaluated over ``window``."""
        return self.combine(F.lit(None), self.aggregate(self.value).over(window))


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum of ``value``, starting from 0."""
    return RunningAggregate(
        value, F.sum, lambda earlier, later: F.zeroifnull(earlier) + F.zeroifnull(later)
    )


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum of ``value``; null until a non-null value is seen."""
    return RunningAggregate(value, F.max, F.greatest)


def running_last(value: Column) -> RunningAggregate:
    """Return an aggregate that tracks the last non-null ``value``; null until one is seen."""
    last = partial(F.last, ignorenulls=True)
    return RunningAggregate(
        value, last, lambda earlier, later: F.coalesce(later, earlier)
    )


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    split_groups: bool = True,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    A plain window sends a whole group to one task. Instead, this range-partitions the rows evenly,
    regardless of group boundaries, and applies the window to each sorted range. Only a range's
    last group can continue into the next, so at most one row per partition is carried over.

    :param group_cols: the grouping columns; empty for a global ordering.
    :param order_by: the sort order within a group. Tied rows can't be split across ranges.
    :param aggregates: maps each output column name to its aggregate.
    :param split_groups: set to false to save a shuffle when no group is known to be skewed.
    """

    def add_aggregates(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    if not split_groups:
        return add_aggregates(df, _preceding_rows_window(group_cols, order_by))

    indexed = (
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # Checkpoint to pin the range boundaries, which Spark resamples on every evaluation.
    ranges = materialize(
        add_aggregates(
            indexed, _preceding_rows_window(["_range", *group_cols], ["_place"])
        )
    )
    # The window adds another shuffle, so one partition may now hold several ranges.
    if ranges.filter("_range > 0").isEmpty():
        return ranges.drop("_range", "_place")

    group_key = F.struct(F.lit(0).alias("_all"), *group_cols)
    carry = F.when(group_key == F.col("_group"), F.col("_carry"))
    combined_cols = [
        agg.combine(carry[name], F.col(name)).alias(name)
        for name, agg in aggregates.items()
    ]
    carries = F.broadcast(_compute_range_carries(ranges, group_key, aggregates))
    return ranges.join(carries, "_range").select(*df.columns, *combined_cols)


def _preceding_rows_window(
    partition_cols: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_range_carries(
    ranges: DataFrame, group_key: Column, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return the first ``_group`` of each ``_range`` and its ``_carry`` from preceding ranges."""
    inclusive_aggs = [
        agg.combine(F.col(name), agg.value).alias(name)
        for name, agg in aggregates.items()
    ]
    range_summaries = ranges.groupBy("_range").agg(
        F.min_by(group_key, "_place").alias("first_group"),
        F.max_by(group_key, "_place").alias("last_group"),
        F.max_by(F.struct(inclusive_aggs), "_place").alias("passed_on"),
    )
    boundaries = range_summaries.selectExpr(
        "_range",
        "stack(2, false, first_group, null, true, last_group, passed_on)"
        " AS (is_end, _group, passed_on)",
    )
    preceding_window = _preceding_rows_window(["_group"], ["_range", "is_end"])
    carry_cols = [
        agg.aggregate(F.col("passed_on")[name]).over(preceding_window).alias(name)
        for name, agg in aggregates.items()
    ]
    return (
        boundaries.withColumn("_carry", F.struct(carry_cols))
        .filter("NOT is_end")
        .select("_range", "_group", "_carry")
    )
