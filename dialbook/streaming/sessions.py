"""Sessionize each caller's sales using a 30-minute inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialbook.functions.dates import gap_exceeds, time_bucket
from dialbook.sources.versioned import KeyedTable
from dialbook.streaming.job import StreamJob
from dialbook.streaming.replay import replay_feeds
from dialbook.streaming.sales import is_late, sale_totals
from dialbook.workspace import output_root

SESSION_GAP = timedelta(minutes=30)

# Sessions are partitioned by the day of their first sale, so a batch reads only the days near its
# sales. The few sessions longer than _USUAL_LENGTH share a partition that every batch reads.
_USUAL_LENGTH = timedelta(hours=12)
_DAY = timedelta(days=1)
_LONG_SESSIONS = -(2**40)
_COLUMNS = ["caller_id", "first_sale", "last_sale", "sale_count", "total_quantity"]


def _session_partition(first_sale: Column | str, last_sale: Column | str) -> Column:
    is_long = gap_exceeds(last_sale, _USUAL_LENGTH, first_sale)
    return F.when(is_long, _LONG_SESSIONS).otherwise(time_bucket(first_sale, _DAY))


def compute_session_changes(
    sales: DataFrame, existing_sessions: DataFrame
) -> DataFrame:
    """Return sessions that ``sales`` create or extend, plus superseded ones flagged ``absorbed``.

    Sales in the same 30-minute bucket always share a session, so they are pre-aggregated.
    This limits skew: the window functions see at most 48 new rows per caller per day.
    """
    start = F.col("first_sale")
    end = F.col("last_sale")
    bounds = [F.min("sold_at").alias("first_sale"), F.max("sold_at").alias("last_sale")]
    bucket_totals = (
        sales.groupBy("caller_id", time_bucket("sold_at", SESSION_GAP))
        .agg(*bounds, *sale_totals())
        .select(*_COLUMNS, F.lit(True).alias("is_new"))
    )
    caller_window = Window.partitionBy("caller_id").orderBy(start, "is_new")
    previous_end = F.max(end).over(
        caller_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_end = F.max(end).over(Window.partitionBy("caller_id", "session_start"))
    partition_changed = _session_partition(start, end) != _session_partition(
        "session_start", session_end
    )
    intervals = (
        bucket_totals.union(existing_sessions.select(*_COLUMNS, F.lit(False)))
        .withColumn(
            "opens",
            F.coalesce(gap_exceeds(start, SESSION_GAP, previous_end), F.lit(True)),
        )
        .withColumn(
            "session_start", F.max(F.when(F.col("opens"), start)).over(caller_window)
        )
        .withColumn(
            "is_superseded", partition_changed | (start != F.col("session_start"))
        )
    )
    updated_sessions = (
        intervals.groupBy("caller_id", F.col("session_start").alias("first_sale"))
        .agg(
            F.max(end).alias("last_sale"),
            F.sum("sale_count").alias("sale_count"),
            F.sum("total_quantity").alias("total_quantity"),
            F.bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
    )
    superseded = intervals.filter("NOT is_new AND is_superseded").select(
        updated_sessions.columns
    )
    return updated_sessions.union(superseded).select(
        *_COLUMNS,
        _session_partition(start, end).alias("day"),
        (~F.col("is_new")).alias("absorbed"),
    )


class SellingSessions(StreamJob):
    """Maintains each caller's sessions from an out-of-order sales stream, excluding late sales.

    Spark's built-in session windows would emit a session only after the watermark has passed it,
    and drop sales that arrive later. This job also writes open sessions, and a delayed sale can
    extend a session or merge two.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, path: str, horizon: str | None = None
    ) -> None:
        super().__init__(spark, path, horizon)
        schema = (
            "caller_id bigint, first_sale timestamp, last_sale timestamp, sale_count bigint,"
            " total_quantity bigint, day bigint"
        )
        key = ["caller_id", "first_sale", "day"]
        self._sessions = KeyedTable(
            spark, f"{path}/sessions", schema, key, part=F.col("day")
        )

    def transform(self, sales: DataFrame) -> DataFrame:
        on_time_sales = sales.filter(F.col("caller_id").isNotNull() & ~is_late())
        projected = on_time_sales.select(
            "id", self.clock, "caller_id", "sold_at", "quantity"
        )
        return self.first_deliveries(projected, "id").drop("id", self.clock)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sales = self.settle(batch_df)
        buckets = sales.select(time_bucket("sold_at", SESSION_GAP)).distinct().collect()
        offsets = (-SESSION_GAP - _USUAL_LENGTH, SESSION_GAP)
        days = {
            (bucket * SESSION_GAP + offset) // _DAY
            for (bucket,) in buckets
            for offset in offsets
        }
        existing = self._sessions.read(
            batch_id - 1, {*days, _LONG_SESSIONS}, sales.select("caller_id")
        )
        self._sessions.upsert(
            batch_id,
            compute_session_changes(sales, existing),
            deleted=F.col("absorbed"),
        )

    def result(self) -> DataFrame:
        return self._sessions.read().select(_COLUMNS)


def stream_selling_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the sales stream by caller, to measure how long continuous selling lasts.

    A gap of more than 30 minutes ends a session. Sales sent more than 48 hours late are excluded.
    All sessions, including open ones, are written to ``selling_sessions``.
    """
    job = SellingSessions(spark, f"{output_root(spark, output_dir)}/selling_sessions")
    return replay_feeds(job, data_dir, "sales_feed")
