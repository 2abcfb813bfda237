"""Hot key detection and data skew mitigation."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialbook.session import estimated_bytes, fits_broadcast, shuffle_partitions

# Sample fraction for counting keys, increased as needed to sample at least this many bytes.
_COUNTED_SHARE, _COUNTED_BYTES = 0.01, 2**20


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> dict[int, float]:
    """Map the ``xxhash64`` of each key exceeding half an average partition to its share of rows.

    The result only affects how work is distributed, never the output, so sampling is safe.
    A table small enough to broadcast can't overload a task and isn't scanned.

    :param df: a table scan or materialized result, since its key columns are read again.
    """
    if fits_broadcast(df):
        return {}
    hashes = df.select(F.xxhash64(*key_cols).alias("hash"))
    fraction = min(
        1.0, max(_COUNTED_SHARE, _COUNTED_BYTES / (estimated_bytes(hashes) + 1))
    )
    sample_counts = (
        hashes.sample(fraction, seed=0).rollup("hash").count().filter("count > 1")
    )
    # There are fewer than 2 * num_partitions hot keys, so this fetches them all plus the total.
    num_partitions = shuffle_partitions(df.sparkSession)
    counts = dict(
        sample_counts.orderBy(F.desc("count"), "hash").take(2 * num_partitions)
    )
    total = counts.pop(None, 0)
    return {
        key_hash: count / total
        for key_hash, count in counts.items()
        if 2 * num_partitions * count > total
    }


def salt(df: DataFrame, num_buckets: Column | int) -> Column:
    """Return a salt in ``[0, num_buckets)`` that is deterministic across task retries.

    The hash includes the input partition id so that exact duplicates don't all get the same salt.
    """
    return F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_buckets)


def deduplicate_within_batches(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch, without a shuffle. Null keys compare equal.

    This provides the map-side deduplication that streaming ``dropDuplicates`` lacks.
    """
    key_names = [f"key_{i}" for i in range(len(key_cols))]

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(
                [*batch.select(key_cols).columns, np.arange(len(batch))],
                [*key_names, "row"],
            )
            first_indices = keys.group_by(key_names, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return df.mapInArrow(deduplicate, df.schema)


def repartition_unless_skewed(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition by a nearly unique key so that several aggregations on it share one shuffle.

    If any key is hot, return ``df`` unchanged so that each aggregation combines map-side first.
    """
    return df if find_hot_keys(df, key_cols) else df.repartition(*key_cols)


def preaggregate_hot_keys(
    df: DataFrame, key_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` for rows with a hot key, grouping by all other columns.

    If those columns have low cardinality, the result can be partitioned by ``key_cols`` without
    salting. Other rows, which aggregation would barely reduce, pass through without a shuffle.

    :param df: a table scan or materialized result, since hot and other rows are read separately.
    """
    hot_keys = find_hot_keys(df, key_cols)
    if not hot_keys:
        return df
    is_hot = F.xxhash64(*key_cols).isin(list(hot_keys))
    group_cols = [name for name in df.columns if name not in measures]
    sums = [F.sum(name).alias(name) for name in measures]
    return df.filter(~is_hot).unionByName(
        df.filter(is_hot).groupBy(group_cols).agg(*sums)
    )
