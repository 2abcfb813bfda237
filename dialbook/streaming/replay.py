"""Replay recorded data through a streaming job, as in a backfill.

Data is appended to an inbox directory in batches. After each batch, the job starts, processes the
new data and stops, so every run after the first resumes from the checkpoint. A later replay appends
only the records missing from the inbox, and so produces the same result as a fresh one.
"""

from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from dialbook.sources import schemas
from dialbook.sources.csv_input import read_by_position
from dialbook.sources.feeds import BATCHES, batch_new_messages, find_new_rows
from dialbook.sources.files import Folder
from dialbook.sources.landing import land_lines
from dialbook.sources.tables import SUCCESS_MARKER, read_table
from dialbook.sources.versioned import BatchLog
from dialbook.streaming.job import StreamJob

# Process a backlog in batches of this size to limit how much data a hot key can send to one task.
MAX_BATCH_BYTES = 32 * 2**30


def replay_feeds(
    job: StreamJob, data_dir: str, *names: str, batches: int = BATCHES
) -> DataFrame:
    """Replay the named feeds through ``job`` in time-based batches and return its final result."""
    feeds = {
        _open_inbox(job, name): read_table(job.spark, data_dir, name) for name in names
    }
    batches_per_feed = [
        batch_new_messages(feed, inbox, batches) for inbox, feed in feeds.items()
    ]
    # Skew from duplicate messages has already been removed from these batches.
    job.expects_floods = False
    # Run once even without new data, to process any input left over from an interrupted replay.
    for current_batches in list(zip_longest(*batches_per_feed)) or [()]:
        for inbox, messages in zip(feeds, current_batches):
            if messages is not None:
                inbox.append(messages)
        streams = [
            _create_stream_reader(job)
            .schema(feed.schema)
            .parquet(inbox.path, recursiveFileLookup=True)
            for inbox, feed in feeds.items()
        ]
        job.start(*streams).awaitTermination()
    return job.result()


def replay_files(
    job: StreamJob, data_dir: str, name: str, batches: int = BATCHES
) -> DataFrame:
    """Replay a raw table's CSV files through ``job`` in batches and return its final result.

    Picks up files archived since an earlier replay, as well as lines added to existing files.
    """
    inbox = _open_inbox(job, name)
    landing = Folder(job.spark, f"{job.path}/landed/{name}")

    def land_and_process() -> None:
        for version in inbox.versions():
            if not landing.holds(f"{version}/{SUCCESS_MARKER}"):
                land_lines(inbox.read([version]), f"{landing.path}/{version}")
        records = read_by_position(
            _create_stream_reader(job), landing.path, schemas.RAW_RECORD_SCHEMAS[name]
        )
        job.start(records).awaitTermination()

    new_lines = find_new_rows(
        read_table(job.spark, data_dir, name), inbox, ["file_name", "line_no"]
    )
    if new_lines is None:
        land_and_process()
    else:
        for batch_index in range(batches):
            inbox.append(
                new_lines.filter(F.pmod(F.crc32("file_name"), batches) == batch_index)
            )
            land_and_process()
    return job.result()


def _open_inbox(job: StreamJob, name: str) -> BatchLog:
    return BatchLog(job.spark, f"{job.path}/inbox/{name}", schemas.TABLES[name].toDDL())


def _create_stream_reader(job: StreamJob) -> DataStreamReader:
    return job.spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
