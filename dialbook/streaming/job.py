"""Base class for streaming jobs: checkpointing, state store settings and the foreachBatch sink."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dialbook.operators.skew import deduplicate_within_batches
from dialbook.session import SHUFFLE_PARTITIONS, overridden
from dialbook.workspace import new_folder, step

# Keep state on disk and upload only each batch's changes. Session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``path``.

    After a failure, Spark retries the unfinished batch with the same batch id. Every table write is
    versioned by that id and so is idempotent: a restart neither loses nor duplicates rows.

    :param horizon: the watermark delay, such as '30 days'. State older than the watermark is
        evicted, and older messages are dropped. By default all state is retained, and the result
        is exact no matter how late a message arrives.
    """

    output_mode = "update"
    # The event-time column used for the watermark.
    clock = "sent_at"
    # Whether duplicates of one message can skew a batch. Disable it if the source rules that out.
    expects_floods = True

    def __init__(
        self, spark: SparkSession, path: str, horizon: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._horizon = horizon
        self._batch_folder = new_folder(spark, "batch")

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state Spark stores in the checkpoint."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`transform`'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        :param interval: the trigger interval, such as '1 minute'. If omitted, the query processes
            all available data and stops.
        :param state_partitions: the number of state store partitions; defaults to the session's
            shuffle partition count. The first run fixes it for the lifetime of the checkpoint.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_and_tidy)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_DEFAULTS.items()
        }
        if state_partitions:
            settings[SHUFFLE_PARTITIONS] = str(state_partitions)
        # A query copies the session's settings when it starts.
        with overridden(self.spark, settings):
            return writer.start()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with step():
            self.store(batch_df, batch_id)

    def first_deliveries(self, messages: DataFrame, *key_columns: str) -> DataFrame:
        """Deduplicate messages by ``key_columns``. Only the keys are kept in state.

        Deduplicates before the shuffle too, to limit skew. Filter and select before calling this.
        """
        if self.expects_floods:
            messages = deduplicate_within_batches(messages, key_columns)
        if self._horizon is None:
            return messages.dropDuplicates(list(key_columns))
        watermarked = messages.withWatermark(self.clock, self._horizon)
        return watermarked.dropDuplicatesWithinWatermark(list(key_columns))

    def settle(self, batch_df: DataFrame) -> DataFrame:
        """Materialize the batch as Parquet, for repeated reads or joins with adaptive execution."""
        batch_df.write.mode("overwrite").parquet(self._batch_folder)
        return self.spark.read.schema(batch_df.schema).parquet(self._batch_folder)
