"""Reconcile the successful calls in each shift report with the sales recorded in that shift."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.dates import gap_exceeds, time_bucket
from dialbook.functions.nulls import all_not_null
from dialbook.operators.joins import join_lookup
from dialbook.operators.timelines import sum_within_intervals
from dialbook.sources.versioned import KeyedTable
from dialbook.streaming.job import StreamJob
from dialbook.streaming.replay import replay_feeds
from dialbook.workspace import output_root, stage

# The maximum shift length, so a valid shift spans at most two calendar days.
DAY = timedelta(hours=24)


class ShiftSales(StreamJob):
    """Aggregates sales per shift from a stream of shift reports and a stream of sales.

    Either side can be arbitrarily late, and a shift must be emitted before its first sale, which
    rules out Spark's stream-stream outer join. Instead, both streams are appended to one event log
    partitioned by day. Each batch reads and recomputes only the affected days and callers.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, path: str, horizon: str | None = None
    ) -> None:
        super().__init__(spark, path, horizon)
        shift_ddl = "report_id bigint, id bigint, calls_successful bigint"
        event_ddl = f"{shift_ddl}, time timestamp, shift_end timestamp, quantity bigint"
        totals_ddl = f"{shift_ddl}, sale_count bigint, total_quantity bigint"
        self._events = KeyedTable(
            spark, f"{path}/events", event_ddl, [], part=time_bucket("time", DAY)
        )
        self._shifts = KeyedTable(spark, f"{path}/shifts", totals_ddl, ["report_id"])

    def transform(self, reports: DataFrame, sales: DataFrame) -> DataFrame:
        shift_events = (
            reports.filter("id IS NOT NULL AND shift_end > shift_start")
            .filter(~gap_exceeds("shift_end", DAY, "shift_start"))
            .withColumnRenamed("shift_start", "time")
            .drop("area", "calls_made")
        )
        sale_events = sales.filter(all_not_null(["caller_id", "sold_at"])).selectExpr(
            "id AS sale_id", "caller_id AS id", "sold_at AS time", "quantity", "sent_at"
        )
        events = shift_events.unionByName(sale_events, allowMissingColumns=True)
        return self.first_deliveries(events, "report_id", "sale_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        events = stage(
            self._events_around(self._events.upsert(batch_id, batch_df), batch_id)
        )
        is_shift = F.col("report_id").isNotNull()
        shift_totals = sum_within_intervals(
            events.filter(is_shift).drop("quantity"),
            events.filter(~is_shift),
            key="id",
            bounds=("time", "shift_end"),
            time="time",
            sums={"sale_count": F.lit(1), "total_quantity": F.col("quantity")},
        )
        self._shifts.upsert(batch_id, shift_totals)

    def result(self) -> DataFrame:
        return self._shifts.read()

    def _events_around(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        """Return shifts that start on a new event's day or the day before, and all their sales."""
        day = time_bucket("time", DAY)
        days = {
            d + offset
            for d in self._events.parts_of(new_events)
            for offset in (-1, 0, 1)
        }
        join_keys = new_events.select("id", day.alias("touched")).selectExpr(
            "id",
            """stack(5,
                true, touched - 1, true, touched,
                false, touched - 1, false, touched, false, touched + 1
            ) AS (is_shift, day)""",
        )
        events = self._events.read(batch_id, days).withColumns(
            {"is_shift": F.col("report_id").isNotNull(), "day": day}
        )
        return join_lookup(events, join_keys, join_keys.columns, "left_semi").drop(
            "is_shift", "day"
        )


def stream_shift_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each shift's reported successful calls with the sales recorded during it.

    Writes one row to ``shift_sales`` per report with an id and a duration of at most 24 hours. A
    sale within overlapping shifts counts towards each of them.
    """
    job = ShiftSales(spark, f"{output_root(spark, output_dir)}/shift_sales")
    return replay_feeds(job, data_dir, "calls_feed", "sales_feed")
