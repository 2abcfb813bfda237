"""Shared batching and progress tracking for merging a feed into a stored table."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from dialbook.sources.feeds import BATCHES, batch_new_messages
from dialbook.sources.versioned import BatchLog, KeyedTable
from dialbook.workspace import step

log = logging.getLogger(__name__)


class FeedMerge(ABC):
    """Merges a feed into a table under ``path``, versioned by the id of the last merged batch.

    Each batch is appended to a write-ahead log (the inbox) before it is merged. The log tracks
    consumed messages and the table tracks merged batches, so a crash never loses or duplicates data.
    """

    path: str
    table: KeyedTable

    @abstractmethod
    def create(self, version: int) -> None:
        """Write the initial snapshot of the table, before any feed messages are applied."""

    @abstractmethod
    def merge(self, batch: DataFrame, base_version: int, version: int) -> DataFrame:
        """Write ``version`` by applying ``batch`` to ``base_version``; return the rows written.

        Only ``base_version`` is read, so replaying a batch is idempotent.
        """

    def result(self) -> DataFrame:
        """Return the stored table as exposed to readers."""
        return self.table.read()

    def run(
        self, feed: DataFrame, batches: int = BATCHES, stop_after: int | None = None
    ) -> None:
        """Recover any interrupted batch, then merge all messages not consumed by an earlier run.

        :param feed: may gain messages between runs, including late ones, and may lose old ones.
        :param batches: the number of time-based batches to split the new messages into.
        :param stop_after: stop after this many batches.
        """
        inbox = BatchLog(feed.sparkSession, f"{self.path}/inbox", feed.schema.toDDL())
        if self.table.version() is None:
            self.create(0)
        self._catch_up(inbox)
        for batch in batch_new_messages(feed, inbox, batches)[:stop_after]:
            inbox.append(batch)
            self._catch_up(inbox)

    def _catch_up(self, inbox: BatchLog) -> None:
        for batch_id in sorted(inbox.versions(after=self.table.version())):
            log.info("%s: merging batch %d", type(self).__name__, batch_id)
            with step():
                self.merge(inbox.read([batch_id]), batch_id - 1, batch_id)


def merge_with_restart(
    merge: FeedMerge, feed: DataFrame, batches: int = BATCHES
) -> DataFrame:
    """Merge ``feed`` in two runs, replaying the full feed to the second run."""
    merge.run(feed, batches, stop_after=batches - 1)
    merge.run(feed, batches=1)
    return merge.result()
