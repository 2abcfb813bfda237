"""Shuffle a corpus into training shards in two passes, using only built-in Spark functions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialbook.llm.rows import (
    split_by_bloom_filter,
    unused_column_name,
    with_struct_fields,
)
from dialbook.session import shuffle_partitions
from dialbook.workspace import stage

# Minimum bucket count, to maintain parallelism even on a small corpus.
_MIN_BUCKETS = 64
# Each task handles one bucket, or enough buckets to fill _TASK_BYTES. The task count is capped at
# the larger of _MOST_TASKS and the session's shuffle partitions; beyond that, each task processes
# several buckets sequentially.
_TASK_BYTES, _MOST_TASKS = 2**26, 2**15
# Per-record memory overhead in bytes; this bounds the number of records in a bucket.
_RECORD_OVERHEAD = 64
# Number of bucket permutations generated by one task.
_BUCKETS_PER_BLOCK = 1024
_COPIES_PER_ROW = 4096


def write_shuffled_shards(
    df: DataFrame, path: str, shards: int = 16, seed: int = 0, bucket_bytes: int = 2**26
) -> DataFrame:
    """Write ``df`` in random order as Parquet partitioned by shard, and read the result back.

    The first pass assigns records to buckets by a seeded hash. The second applies a Fisher-Yates
    shuffle to each bucket and writes it. The concatenated buckets form a uniformly random
    permutation of all records, which is split into shards whose row counts differ by at most one.
    Each row gets a ``shard`` and a ``slot``, its contiguous zero-based position in that shard.

    The result depends only on the rows and parameters, not on partitioning or retries. Null values
    are allowed. Duplicate texts and fully duplicate rows are distributed like any others, and each
    gets its own slot. Only fully duplicate rows and Bloom filter false positives go through more
    than one Spark shuffle. Empty input produces no shards.

    :param path: output directory, which must not already exist.
    :param bucket_bytes: average bucket size, which should fit in a task's memory.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    values = [F.col("record")[name].cast("string") for name in df.columns]
    size = sum(
        (F.zeroifnull(F.octet_length(value)) for value in values),
        F.lit(_RECORD_OVERHEAD),
    )
    record_hash = F.xxhash64(F.lit(seed), *values, *map(F.isnull, values))
    records = df.select(F.struct("*").alias("record")).withColumn("draw", record_hash)

    hashes = stage(
        records.groupBy("draw").agg(F.count("*").alias("n"), F.sum(size).alias("bytes"))
    )
    n_rows, total_bytes, n_distinct = hashes.agg(
        F.sum("n"), F.sum("bytes"), F.count("*")
    ).first()
    if n_distinct < (n_rows or 0):
        duplicate_hashes = stage(hashes.filter("n > 1").select("draw"))
        unique_hashes, _ = split_by_bloom_filter(
            hashes.select("draw"), "draw", duplicate_hashes
        )
        unique_records, candidates = split_by_bloom_filter(
            records, "draw", duplicate_hashes
        )
        rehashed = stage(_rehash_duplicates(candidates, values))
        records = unique_records.union(rehashed)
        hashes = unique_hashes.union(rehashed.select("draw"))
    n_buckets = max(_MIN_BUCKETS, math.ceil((total_bytes or 0) / bucket_bytes))
    bucket = F.pmod("draw", F.lit(n_buckets)).cast("int").alias("bucket")

    permutations = _build_bucket_permutations(
        hashes.groupBy(bucket).count(), n_buckets, seed
    )
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("draw"))
    n_tasks_by_size = max(_MIN_BUCKETS, math.ceil((total_bytes or 0) / _TASK_BYTES))
    n_tasks = min(
        n_buckets,
        n_tasks_by_size,
        max(_MOST_TASKS, shuffle_partitions(df.sparkSession)),
    )
    ranked = (
        records.select("*", bucket)
        .repartitionById(n_tasks, "bucket")
        .withColumn("rank", rank)
    )
    permutations = permutations.repartitionById(n_tasks, "bucket")
    assigned = ranked.join(permutations.hint("merge"), "bucket").selectExpr(
        "record",
        "records_before + element_at(places, rank) AS position",
        f"int(position * {shards} div {n_rows or 1}) AS shard",
        f"position - (shard * {n_rows or 1}L + {shards - 1}) div {shards} AS slot",
    )

    temp_column = unused_column_name(df, "place")
    flattened = assigned.select(
        "record.*", F.struct("shard", "slot").alias(temp_column)
    )
    result = (
        with_struct_fields(flattened, F.col(temp_column))
        .drop(temp_column)
        .sortWithinPartitions("shard", "slot")
    )
    result.write.partitionBy("shard").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(result.schema).parquet(path)


def _rehash_duplicates(records: DataFrame, values: Sequence[Column]) -> DataFrame:
    """Salt each duplicate record's hash with its copy number to avoid bucket skew.

    The new hash also includes ``values``, which separates distinct records whose hashes collided.
    """
    record_counts = records.groupBy("record", "draw").count()
    chunks = record_counts.selectExpr(
        "*", f"explode(sequence(1, count, {_COPIES_PER_ROW})) AS first"
    )
    copies = chunks.repartition("draw", "first").selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_COPIES_PER_ROW - 1}, count))) AS copy",
    )
    return copies.select("record", F.xxhash64("draw", "copy", *values).alias("draw"))


def _build_bucket_permutations(
    counts: DataFrame, n_buckets: int, seed: int
) -> DataFrame:
    """Return each bucket's global offset (``records_before``) and permutation (``places``).

    Spark's ``shuffle`` function uses Fisher-Yates with one random number generator per partition.
    Pinning each bucket's partition and its order within it makes the result deterministic.
    """
    blocks = counts.withColumn("block", F.expr(f"int(bucket div {_BUCKETS_PER_BLOCK})"))
    block_totals = blocks.groupBy("block").agg(F.sum("count").alias("count"))
    block_offset = F.sum("count").over(Window.orderBy("block")) - F.col("count")
    block_starts = block_totals.select("block", block_offset.alias("block_start"))

    offset_in_block = F.sum("count").over(
        Window.partitionBy("block").orderBy("bucket")
    ) - F.col("count")
    permutation = F.shuffle(
        F.sequence(F.lit(0), F.col("count").cast("int") - 1), F.lit(seed)
    )
    permutations = (
        blocks.repartitionById(math.ceil(n_buckets / _BUCKETS_PER_BLOCK), "block")
        .withColumn("within", offset_in_block)
        .sortWithinPartitions("block", "bucket")
        .select("block", "bucket", "within", permutation.alias("places"))
    )
    return (
        stage(permutations)
        .join(block_starts, "block")
        .selectExpr("bucket", "block_start + within AS records_before", "places")
    )
