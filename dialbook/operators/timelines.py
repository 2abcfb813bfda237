"""Temporal joins that union both sides into one sorted timeline to avoid pairwise comparisons."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialbook.functions.nulls import all_not_null
from dialbook.operators.running import (
    running_last,
    running_sum,
    with_running_aggregates,
)


def join_as_of(
    df: DataFrame, states: DataFrame, key: str, time: str, tie_break: str
) -> DataFrame:
    """Join each row to the latest state for its key at or before its timestamp.

    This is a left join: no row is dropped or duplicated, and null keys and timestamps never match.

    :param key: the join key. Both sides must have this column and the ``time`` column.
    :param tie_break: the column of ``states`` that breaks timestamp ties; the highest value wins.
    """
    state = F.struct([name for name in states.columns if name not in (key, time)])
    changes = states.filter(all_not_null([key, time])).select(
        key, time, state.alias("_state")
    )
    probes = df.withColumn("_scatter", F.hash(*df.columns))
    order_by = [
        F.asc_nulls_first(time),
        F.asc_nulls_last(f"_state.{tie_break}"),
        "_scatter",
    ]
    timeline = probes.unionByName(changes, allowMissingColumns=True)
    forward_filled = with_running_aggregates(
        timeline, [key], order_by, {"_latest": running_last(F.col("_state"))}
    )
    return forward_filled.filter(F.col("_state").isNull()).select(
        *df.columns, "_latest.*"
    )


def sum_within_intervals(
    intervals: DataFrame,
    events: DataFrame,
    key: str,
    bounds: tuple[str, str],
    time: str,
    sums: Mapping[str, Column],
) -> DataFrame:
    """For each distinct interval, sum the events with the same key in ``[start, end)``.

    Each sum is the running total at the end minus that at the start, so the cost scales with the
    number of intervals plus the number of events, regardless of overlap.

    :param key: the join key, present on both sides.
    :param bounds: the start (inclusive) and end (exclusive) columns. End must be after start.
    :param time: the event timestamp column.
    :param sums: maps each output column name to the integer event expression to sum.
    """
    start, end = bounds
    endpoints = intervals.select(
        key,
        F.struct(intervals.columns).alias("_interval"),
        F.expr(f"stack(2, `{start}`, -1, `{end}`, 1) AS (_time, _sign)"),
    )
    event_totals = (
        events.filter(all_not_null([key, time]))
        .groupBy(key, F.col(time).alias("_time"))
        .agg(*[F.sum(value).alias(f"_{name}") for name, value in sums.items()])
    )
    running_totals = with_running_aggregates(
        endpoints.unionByName(event_totals, allowMissingColumns=True),
        [key],
        ["_time", F.asc_nulls_last("_interval")],
        {name: running_sum(F.col(f"_{name}")) for name in sums},
    )
    return (
        running_totals.filter(F.col("_sign").isNotNull())
        .groupBy("_interval")
        .agg(*[F.sum(F.col(name) * F.col("_sign")).alias(name) for name in sums])
        .select("_interval.*", *sums)
    )
