"""Streaming job that maintains the employee address list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.operators.columns import filter_by_values
from dialbook.plans.incremental.personal import get_latest_changes
from dialbook.plans.reports.addresses import address_and_zip_code
from dialbook.sources.tables import read_table
from dialbook.sources.versioned import KeyedTable
from dialbook.streaming.job import StreamJob
from dialbook.streaming.replay import replay_feeds
from dialbook.workspace import output_root


class LiveAddressList(StreamJob):
    """Maintains the latest address of each employee in an area from a personal-data change stream.

    The state holds the latest change per employee, including departures, so duplicate and
    out-of-order messages cannot overwrite a newer change.
    """

    def __init__(self, calls: DataFrame, path: str, area: str = "Marketing") -> None:
        super().__init__(calls.sparkSession, path)
        self._members = filter_by_values(calls, "area", area).select("id").distinct()
        schema = "id bigint, address string, zip_code string, changed_at timestamp"
        self._list = KeyedTable(self.spark, f"{path}/list", schema, ["id"])

    def transform(self, changes: DataFrame) -> DataFrame:
        return get_latest_changes(changes)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self.settle(batch_df).join(self._members, "id")
        updates = changes.select(
            "id", *address_and_zip_code(), "changed_at", "has_left"
        )
        self._list.upsert(batch_id, updates, deleted=F.col("has_left"))

    def result(self) -> DataFrame:
        return self._list.read()


def stream_marketing_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream updates to the Marketing address list, so that gifts go to current addresses.

    The table in ``live_addresses`` starts empty and has one row per employee who appears in the
    feed and has not left the company.
    """
    calls = read_table(spark, data_dir, "employee_calls")
    job = LiveAddressList(calls, f"{output_root(spark, output_dir)}/live_addresses")
    return replay_feeds(job, data_dir, "personal_feed")
