"""Streaming call metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.nulls import all_not_null
from dialbook.functions.numbers import total
from dialbook.operators.joins import join_summary
from dialbook.operators.ranking import top_scores
from dialbook.plans.reports.performers import (
    SUCCESS_RATIO_COLUMN,
    filter_above_threshold,
)
from dialbook.sources.versioned import KeyedTable
from dialbook.streaming.job import StreamJob
from dialbook.streaming.replay import replay_feeds, replay_files
from dialbook.workspace import output_root, stage

_COUNTS = ["calls_made", "calls_successful"]


class LiveCallTotals(StreamJob):
    """Maintains record counts and call totals per area from a stream of call-count records."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = (
            "area string, records bigint, incomplete bigint, total_calls_made bigint,"
            " total_calls_successful bigint, percentage_successful double"
        )
        self._totals = KeyedTable(spark, f"{path}/totals", schema, ["area"])

    def transform(self, records: DataFrame) -> DataFrame:
        total_made = total("calls_made")
        total_successful = total("calls_successful")
        return records.groupBy("area").agg(
            F.count("*").alias("records"),
            F.count_if(~all_not_null(_COUNTS)).alias("incomplete"),
            total_made.alias("total_calls_made"),
            total_successful.alias("total_calls_successful"),
            F.try_divide(total_successful * 100.0, total_made).alias(
                "percentage_successful"
            ),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._totals.read()


class LiveBestPerformers(StreamJob):
    """Maintains each area's top three ranks by success rate, above 75%, from shift reports.

    A top performer can drop below an employee who has not reported for weeks, so each batch ranks
    the stored totals of all employees, not just the updated ones.
    """

    def __init__(
        self, spark: SparkSession, path: str, horizon: str | None = None
    ) -> None:
        super().__init__(spark, path, horizon)
        totals_schema = (
            "area string, id bigint, calls_made bigint, calls_successful bigint"
        )
        ranking_schema = f"{totals_schema}, {SUCCESS_RATIO_COLUMN} double, rank int"
        self._totals = KeyedTable(
            spark, f"{path}/totals", totals_schema, ["area", "id"]
        )
        self._list = KeyedTable(spark, f"{path}/list", ranking_schema, ["area", "id"])

    def transform(self, reports: DataFrame) -> DataFrame:
        counts = reports.select("report_id", self.clock, "area", "id", *_COUNTS)
        deduped = self.first_deliveries(
            counts.filter(all_not_null(["id", *_COUNTS])), "report_id"
        )
        return deduped.groupBy("area", "id").agg(
            *[F.sum(name).alias(name) for name in _COUNTS]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.upsert(batch_id, batch_df)
        eligible = stage(filter_above_threshold(self._totals.read(batch_id)))
        ranks = top_scores(eligible, ["area"], SUCCESS_RATIO_COLUMN, 3, F.lit(1))
        self._list.replace(
            batch_id, join_summary(eligible, ranks, ["area", SUCCESS_RATIO_COLUMN])
        )

    def result(self) -> DataFrame:
        return self._list.read()


def stream_csv_call_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate calls per department as CSV files arrive from the offices.

    Records with an unparseable count are counted as ``incomplete``. The totals are written to
    ``live_call_totals``.
    """
    job = LiveCallTotals(spark, f"{output_root(spark, output_dir)}/live_call_totals")
    return replay_files(job, data_dir, "calls_csv")


def stream_best_performers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the bonus shortlist from the running totals of the shift report stream.

    Applies the same rules as ``best_performers``. Reports with a null id or count are skipped. The
    shortlist is written to ``live_best_performers``.
    """
    job = LiveBestPerformers(
        spark, f"{output_root(spark, output_dir)}/live_best_performers"
    )
    return replay_feeds(job, data_dir, "calls_feed")
