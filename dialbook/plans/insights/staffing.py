"""Weekly headcount and hourly shift coverage per department."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialbook.functions.dates import to_micros, gap_exceeds, week_start
from dialbook.functions.numbers import total
from dialbook.operators.joins import join_lookup
from dialbook.operators.running import (
    running_max,
    running_last,
    running_sum,
    with_running_aggregates,
)
from dialbook.operators.skew import find_hot_keys
from dialbook.sources.tables import read_employees, read_table
from dialbook.workspace import stage

_MICROS_PER_HOUR = to_micros(timedelta(hours=1))
MAX_SHIFT_DURATION = timedelta(hours=24)


def weekly_turnover(
    calls: DataFrame, personal: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute opening and closing headcount, hires, rehires and departures per home area and week.

    Only weeks with at least one change record are included.
    """
    statuses = stage(
        changes.filter("id IS NOT NULL")
        .groupBy("id", "changed_at")
        .agg((~F.max_by("has_left", "change_id")).alias("is_on"))
    )
    employees = stage(
        personal.selectExpr("id", "true AS was_stored")
        .union(statuses.selectExpr("id", "false"))
        .unionByName(calls.select("id", "area"), allowMissingColumns=True)
        .groupBy("id")
        .agg(F.min("area").alias("area"), F.max("was_stored").alias("was_stored"))
        .filter("id IS NOT NULL AND was_stored IS NOT NULL")
    )
    running_aggs = {
        "was_on": running_last(F.col("is_on")),
        "ever_on": running_max(F.col("is_on")),
    }
    week = week_start("changed_at").alias("week_start")
    transitions = (
        with_running_aggregates(
            join_lookup(statuses, employees, ["id"]),
            ["id"],
            ["changed_at"],
            running_aggs,
        )
        .withColumn("moves", F.expr("is_on != coalesce(was_on, was_stored)"))
        .withColumn("is_known", F.expr("was_stored OR ever_on IS TRUE"))
        .select("area", week, "moves", "is_on", "is_known")
    )
    # The number of calendar weeks bounds this array, and so each area's row count and window size.
    weeks = statuses.agg(F.collect_set(week)).scalar()
    initial_counts = employees.groupBy("area").agg(
        F.count_if("was_stored").alias("start")
    )
    grid = initial_counts.withColumn("weeks", weeks).withColumn(
        "week_start", F.explode("weeks")
    )

    net_change = F.expr("hired + returned - departed")
    cumulative_change = F.sum(net_change).over(
        Window.partitionBy("area").orderBy("week_start")
    )
    return (
        transitions.unionByName(grid.drop("weeks"), allowMissingColumns=True)
        .groupBy("area", "week_start")
        .agg(
            F.max("start").alias("start"),
            F.expr("count_if(moves AND is_on AND NOT is_known) AS hired"),
            F.expr("count_if(moves AND is_on AND is_known) AS returned"),
            F.expr("count_if(moves AND NOT is_on) AS departed"),
        )
        .withColumn("closing", F.col("start") + cumulative_change)
        .withColumn("opening", F.col("closing") - net_change)
        .select(
            "area", "week_start", "opening", "hired", "returned", "departed", "closing"
        )
        .withColumn("turnover", F.expr("try_divide(2 * departed, opening + closing)"))
    )


def staffing_by_hour(reports: DataFrame) -> DataFrame:
    """Compute employees on shift, staff hours and prorated calls per area and UTC hour.

    Shifts are shuffled before being exploded, and no self-join is needed. Overlapping reports are
    merged by clipping each shift's start to the latest end of the employee's earlier shifts. Shifts
    are then split into hourly segments, whose start and end events are partially aggregated per
    area in each task before the running sum over time.
    """
    start = F.unix_micros("shift_start")
    end = F.unix_micros("shift_end")
    hour, group_keys = F.col("hour"), ["area", "hour"]
    hours = F.sequence(
        start - F.pmod(start, _MICROS_PER_HOUR), end - 1, F.lit(_MICROS_PER_HOUR)
    )
    start_offset = F.greatest(start - hour, F.lit(0))
    end_offset = F.least(end - hour, F.lit(_MICROS_PER_HOUR))
    covered_until = F.greatest(F.unix_micros("earlier_end") - hour, F.lit(0))
    segment_columns = {
        "since": F.when(
            covered_until < end_offset, F.greatest(start_offset, covered_until)
        ).otherwise(0),
        "until": end_offset,
        "adds": (covered_until < end_offset).cast("int"),
        "arrives": (covered_until == 0).cast("int"),
        "part": F.col("calls_made") * ((end_offset - start_offset) / (end - start)),
    }
    events = (
        _prepare_shifts(reports)
        .withColumn("hour", F.explode(hours))
        .withColumns(segment_columns)
        .selectExpr(
            *group_keys,
            "stack(2, since, adds, part, arrives, until, -adds, 0D, 0)"
            " AS (time, step, calls, arrivals)",
        )
        .filter(F.col("time") < _MICROS_PER_HOUR)
    )
    sums = [F.sum(name).alias(name) for name in ("calls", "arrivals")]
    return (
        _sweep_intervals(events, group_keys, *sums)
        .groupBy("area", F.timestamp_micros("hour").alias("hour_start"))
        .agg(
            F.sum("arrivals").alias("employees"),
            F.max("open").alias("peak_employees"),
            (
                F.sum(F.col("step") * (_MICROS_PER_HOUR - F.col("time")))
                / _MICROS_PER_HOUR
            ).alias("staff_hours"),
            total("calls").alias("calls_made"),
        )
    )


def _prepare_shifts(reports: DataFrame) -> DataFrame:
    """Deduplicate valid reports and add ``earlier_end``, the latest prior end per id and area."""
    keys = ["id", "area"]
    order_by = ["shift_start", "report_id", "shift_end", "calls_made"]
    shifts = (
        reports.filter("id IS NOT NULL AND shift_end > shift_start")
        .filter(~gap_exceeds("shift_end", MAX_SHIFT_DURATION, "shift_start"))
        .select("report_id", "id", "area", "calls_made", "shift_start", "shift_end")
    )
    running_aggs = {"earlier_end": running_max(F.col("shift_end"))}
    if find_hot_keys(shifts, keys):
        return with_running_aggregates(shifts.distinct(), keys, order_by, running_aggs)

    # Duplicates are adjacent in this sort order, so deduplication needs no extra shuffle.
    # Repartition first to keep the comparison struct out of the shuffle.
    shifts = shifts.repartition(*keys)
    report = F.struct(*order_by)
    running_aggs["previous"] = running_last(report)
    ordered = with_running_aggregates(
        shifts, keys, order_by, running_aggs, split_groups=False
    )
    return ordered.filter(~report.eqNullSafe(F.col("previous"))).drop("previous")


def _sweep_intervals(
    events: DataFrame, group_keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Compute the net ``step`` and resulting ``open`` interval count per group and ``time``."""
    deltas = events.groupBy(*group_keys, "time").agg(F.sum("step").alias("step"), *aggs)
    running = with_running_aggregates(
        deltas, group_keys, ["time"], {"open": running_sum(F.col("step"))}
    )
    return running.withColumn("open", F.col("open") + F.col("step"))


def staff_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly headcount and turnover for each department.

    The ids in the personal table form the initial headcount. Changes are counted by event time
    rather than send time, and only if they alter employment status. Rehires are counted as
    ``returned``. ``turnover`` is departures divided by mean headcount.
    """
    changes = read_table(spark, data_dir, "personal_feed")
    return weekly_turnover(*read_employees(spark, data_dir), changes)


def hourly_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly staffing levels per department for shift planning.

    ``employees`` counts everyone on shift during the hour, and ``peak_employees`` is the maximum
    concurrent count. An employee's overlapping reports count once in ``staff_hours``. Calls are
    prorated evenly over their shift. Shifts with a null id or longer than 24 hours are excluded.
    """
    return staffing_by_hour(read_table(spark, data_dir, "calls_feed"))
