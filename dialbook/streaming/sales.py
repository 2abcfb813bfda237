"""Streaming sales ingestion and metrics."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.dates import gap_exceeds
from dialbook.functions.nulls import all_not_null
from dialbook.functions.numbers import total
from dialbook.operators.joins import join_lookup
from dialbook.operators.ranking import filter_top_ranks
from dialbook.plans.reports.sales import filter_product_sales, product_totals_per_area
from dialbook.session import run_concurrently
from dialbook.sources import schemas
from dialbook.sources.feeds import ALLOWED_LATENESS
from dialbook.sources.tables import read_table
from dialbook.sources.versioned import BatchLog, KeyedTable
from dialbook.streaming.job import StreamJob
from dialbook.streaming.replay import replay_feeds
from dialbook.workspace import materialize, output_root


def is_late() -> Column:
    """Check whether a sale was sent more than 48 hours after ``sold_at``; null if that is null.

    Unlike a watermark, this depends only on the message itself and not on arrival order.
    """
    return gap_exceeds("sent_at", ALLOWED_LATENESS, "sold_at")


def sale_totals() -> list[Column]:
    """Return the aggregate expressions for sale count and total quantity."""
    return [F.count("*").alias("sale_count"), total("quantity").alias("total_quantity")]


class SalesIngestion(StreamJob):
    """Deduplicates sales, appends the valid ones and quarantines the rest with a reason."""

    output_mode = "append"

    def __init__(self, calls: DataFrame, path: str, horizon: str | None = None) -> None:
        super().__init__(calls.sparkSession, path, horizon)
        self._callers = calls.selectExpr(
            "id AS caller_id", "true AS is_known"
        ).distinct()
        schema = f"{schemas.SALES_FEED.toDDL()}, status string"
        self.accepted = BatchLog(self.spark, f"{path}/accepted", schema)
        self.quarantine = BatchLog(self.spark, f"{path}/quarantine", schema)

    def transform(self, sales: DataFrame) -> DataFrame:
        return self.first_deliveries(sales, "id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        status = (
            F.when(
                ~all_not_null(["caller_id", "product_sold", "quantity", "sold_at"]),
                "incomplete",
            )
            .when(F.col("is_known").isNull(), "unknown_caller")
            .when(is_late(), "late")
            .otherwise("accepted")
        )
        enriched = join_lookup(
            self.settle(batch_df), self._callers, ["caller_id"], "left"
        )
        classified = materialize(enriched.withColumn("status", status))
        writes = [
            partial(
                self.accepted.write, batch_id, classified.filter("status = 'accepted'")
            ),
            partial(
                self.quarantine.write,
                batch_id,
                classified.filter("status != 'accepted'"),
            ),
        ]
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.accepted.read().unionByName(self.quarantine.read())


class LiveTopProducts(StreamJob):
    """Maintains each area's three best-selling products in a country from a stream of sales.

    The employee join runs per micro-batch, where a skewed caller key can be salted.
    """

    output_mode = "append"

    def __init__(
        self,
        calls: DataFrame,
        path: str,
        country: str = "Netherlands",
        horizon: str | None = None,
    ) -> None:
        super().__init__(calls.sparkSession, path, horizon)
        self._calls, self._country = calls, country
        totals_schema = "area string, product_sold string, total_quantity bigint"
        key = ["area", "product_sold"]
        self._totals = KeyedTable(self.spark, f"{path}/totals", totals_schema, key)
        self._report = KeyedTable(
            self.spark, f"{path}/report", f"{totals_schema}, rank int", key
        )

    def transform(self, sales: DataFrame) -> DataFrame:
        country_sales = filter_product_sales(sales, self._country)
        projected = country_sales.select(
            "id", self.clock, "caller_id", "product_sold", "quantity"
        )
        return self.first_deliveries(projected, "id").drop("id", self.clock)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        totals = (
            product_totals_per_area(self.settle(batch_df), self._calls)
            .unionByName(self._totals.read(batch_id - 1))
            .groupBy("area", "product_sold")
            .agg(F.sum("total_quantity").alias("total_quantity"))
        )
        snapshot = self._totals.replace(batch_id, totals)
        self._report.replace(
            batch_id, filter_top_ranks(snapshot, ["area"], "total_quantity", 3)
        )

    def result(self) -> DataFrame:
        return self._report.read()


class SlidingCountrySales(StreamJob):
    """Aggregates on-time sales per country in one-hour windows that slide every 15 minutes.

    A window is written as soon as it has a sale, and updated whenever it receives another.
    The watermark is on ``sold_at`` here, so that it also evicts old window state; ``horizon``
    should exceed the 48 hours of allowed lateness.
    """

    clock = "sold_at"

    def __init__(
        self, spark: SparkSession, path: str, horizon: str | None = None
    ) -> None:
        super().__init__(spark, path, horizon)
        schema = "window_start timestamp, country string, sale_count bigint, total_quantity bigint"
        self._windows = KeyedTable(
            spark, f"{path}/windows", schema, ["window_start", "country"]
        )

    def transform(self, sales: DataFrame) -> DataFrame:
        on_time_sales = sales.filter(~is_late()).select(
            "id", "sold_at", "country", "quantity"
        )
        return (
            self.first_deliveries(on_time_sales, "id")
            .groupBy(F.window("sold_at", "1 hour", "15 minutes"), "country")
            .agg(*sale_totals())
            .withColumn("window_start", F.col("window.start"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._windows.read()


def stream_sales_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the sales feed, removing duplicates and quarantining sales that fail validation.

    Returns the union of the accepted and quarantine tables in ``sales_intake``. ``status`` is the
    first match among 'incomplete', 'unknown_caller', 'late' and 'accepted'.
    """
    calls = read_table(spark, data_dir, "employee_calls")
    job = SalesIngestion(calls, f"{output_root(spark, output_dir)}/sales_intake")
    return replay_feeds(job, data_dir, "sales_feed")


def stream_top_products_netherlands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each department's product ranking for the Netherlands from the sales stream.

    Applies the rules of ``top_3_most_sold_per_department_netherlands`` to the deduplicated feed.
    The report is written to ``live_top_products``.
    """
    calls = read_table(spark, data_dir, "employee_calls")
    job = LiveTopProducts(calls, f"{output_root(spark, output_dir)}/live_top_products")
    return replay_feeds(job, data_dir, "sales_feed")


def stream_sliding_country_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track sales per country over a sliding one-hour window, to detect drops in activity.

    A window starts every 15 minutes, so each sale belongs to four windows. They are written to
    ``country_windows``.
    """
    job = SlidingCountrySales(
        spark, f"{output_root(spark, output_dir)}/country_windows"
    )
    return replay_feeds(job, data_dir, "sales_feed")
