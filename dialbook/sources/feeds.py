"""Incremental ingestion of feed messages, batched by send time.

New messages are detected by comparing ids with those already ingested, never by timestamp, because
messages can arrive late and out of order. Redeliveries are exact duplicates, including ``sent_at``,
so within a run they fall into the same batch.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.operators.joins import join_lookup
from dialbook.operators.skew import find_hot_keys
from dialbook.sources.versioned import BatchLog
from dialbook.workspace import stage

BATCHES = 3
# A message is late if it is sent more than this long after its event time.
ALLOWED_LATENESS = timedelta(hours=48)


def find_new_rows(
    df: DataFrame, inbox: BatchLog, keys: Sequence[str]
) -> DataFrame | None:
    """Return the rows of ``df`` whose ``keys`` are not yet in ``inbox``.

    Return ``None`` if the inbox already has a batch and there are no new rows. Only the key columns
    of existing rows are read and compared.
    """
    if next(inbox.versions(), None) is None:
        return df
    new_keys = stage(
        df.select(*keys).distinct().join(inbox.read(), list(keys), "left_anti")
    )
    return (
        None
        if new_keys.isEmpty()
        else stage(join_lookup(df, new_keys, keys, "left_semi"))
    )


def batch_new_messages(
    feed: DataFrame, inbox: BatchLog, num_batches: int = BATCHES
) -> list[DataFrame]:
    """Split the messages not yet in ``inbox`` into batches of equal ``sent_at`` intervals.

    The feed's first column is the message key. If there are hot keys, messages are deduplicated
    here so that mass redeliveries neither bloat the inbox nor reach a stream.
    """
    keys = feed.columns[:1]
    new_rows = find_new_rows(feed, inbox, keys)
    if new_rows is None:
        return []
    sent_micros = F.unix_micros("sent_at")
    min_ts, max_ts = new_rows.agg(
        F.zeroifnull(F.min(sent_micros)), F.zeroifnull(F.max(sent_micros))
    ).first()
    batch_ends = {
        min_ts + (max_ts - min_ts) * i // num_batches for i in range(1, num_batches + 1)
    }
    boundaries = [
        F.timestamp_micros(F.lit(ts)) for ts in [min_ts - 1, *sorted(batch_ends)]
    ]
    messages = new_rows.distinct() if find_hot_keys(new_rows, keys) else new_rows
    return [
        messages.filter((F.col("sent_at") > start) & (F.col("sent_at") <= end))
        for start, end in pairwise(boundaries)
    ]
