"""Feed quality checks: delays, duplicate deliveries and overlapping shifts."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.dates import elapsed_micros, to_micros, week_start
from dialbook.operators.running import running_max, with_running_aggregates
from dialbook.sources.feeds import ALLOWED_LATENESS
from dialbook.sources.tables import read_table

# Each feed's message id column and event time column (the earliest valid send time).
FEEDS = {
    "calls_feed": ("report_id", "shift_end"),
    "personal_feed": ("change_id", "changed_at"),
    "sales_feed": ("id", "sold_at"),
}


def compute_weekly_delays(
    feed: DataFrame, id_col: str, event_time_col: str
) -> DataFrame:
    """Compute delivery counts and delay metrics per UTC week of event time.

    Messages without an event time are grouped under a null week.
    """
    delay = F.col("delay")
    return (
        feed.groupBy(
            id_col,
            week_start(event_time_col).alias("week_start"),
            elapsed_micros(event_time_col, "sent_at").alias("delay"),
        )
        .agg(F.count("*").alias("deliveries"))
        .groupBy("week_start")
        .agg(
            F.count("*").alias("messages"),
            F.sum("deliveries").alias("deliveries"),
            F.count_if(delay < 0).alias("early"),
            F.count_if(delay > to_micros(ALLOWED_LATENESS)).alias("late"),
            (F.max(delay) / to_micros(timedelta(hours=1))).alias("longest_delay_hours"),
        )
    )


def find_shift_overlaps(reports: DataFrame) -> DataFrame:
    """Return the shifts that start before an earlier shift of the same employee has ended.

    Shifts are ordered by start, end and report id. Each is listed once, against the earlier shift
    that ends last, so n reports of the same interval produce n - 1 rows rather than every pair.
    """
    order = ["shift_start", "shift_end", "report_id"]
    shifts = (
        reports.filter("id IS NOT NULL AND shift_end > shift_start")
        .select("report_id", "id", "shift_start", "shift_end", "calls_successful")
        .distinct()
    )
    latest_ending_shift = running_max(F.struct("shift_end", "shift_start", "report_id"))
    overlap_micros = elapsed_micros(
        "shift_start", F.least("shift_end", "earlier.shift_end")
    )
    same_hours = F.expr(
        "earlier.shift_start = shift_start AND earlier.shift_end = shift_end"
    )
    return (
        with_running_aggregates(shifts, ["id"], order, {"earlier": latest_ending_shift})
        .filter("shift_start < earlier.shift_end")
        .select(
            *shifts.columns,
            F.col("earlier.report_id").alias("earlier_report_id"),
            (overlap_micros / to_micros(timedelta(minutes=1))).alias("overlap_minutes"),
            same_hours.alias("same_hours"),
        )
    )


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure message delays per feed and week, to determine when weekly metrics are final.

    ``early`` counts the messages sent before their event time, and ``late`` those sent more than
    48 hours after it.
    """
    reports = [
        compute_weekly_delays(read_table(spark, data_dir, name), *columns).select(
            F.lit(name).alias("source"), "*"
        )
        for name, columns in FEEDS.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def overlapping_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping shift reports, which may double-count calls."""
    return find_shift_overlaps(read_table(spark, data_dir, "calls_feed"))
