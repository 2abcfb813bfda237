"""Detect near-duplicate documents using SimHash fingerprints and pigeonhole blocking."""

from functools import reduce
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialbook.llm.batches import map_text_batches
from dialbook.llm.groups import min_member_per_component
from dialbook.llm.rows import document_key, split_by_bloom_filter, unused_column_name
from dialbook.operators.joins import join_lookup
from dialbook.workspace import stage

_SEED = 42
_HASH_BATCH_SIZE = 2**15
# Fingerprints in a bucket match on all bits outside the ``free`` mask; ``shared`` holds those bits.
_BUCKET_KEY = ["free", "shared"]


def fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles, counting duplicates. Text shorter than a
    shingle is treated as one shingle. Null text or text with no words hashes to zero.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shifted = [
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()

    return map_text_batches(
        lambda texts: [*map(compute_simhash, texts)], text_column, "bigint"
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 256
) -> DataFrame:
    """Find all fingerprint pairs within Hamming distance ``max_distance``. Pairs may repeat.

    The bits are split into ``max_distance + 1`` blocks, so any such pair matches exactly on at
    least one block. Fingerprints are bucketed by block value, and each bucket is self-joined.
    Oversized buckets are split recursively on their remaining bits until all are within the limit.
    This misses no pairs and keeps the join from becoming quadratic on a very large corpus or a
    large cluster of near-duplicates.

    :param fingerprints: a materialized table with a ``fingerprint`` column of distinct bigints.
    """
    # Buckets with fewer free bits than blocks can't be split, but hold <= 2**max_distance values.
    size_limit = max(max_bucket_size, 2**max_distance)
    block_masks = F.expr(f"""transform(sequence(0, {max_distance}), block -> aggregate(
        filter(
            filter(sequence(0, 63), bit -> getbit(free, bit) = 1),
            (bit, rank) -> rank % {max_distance + 1} = block
        ),
        0L,
        (mask, bit) -> mask | shiftleft(1L, bit)
    ))""").alias("blocks")
    full_mask = fingerprints.sparkSession.sql("SELECT -1L AS free")
    initial_masks = F.lit(full_mask.select(block_masks).first()[0]).cast(
        "array<bigint>"
    )
    pending = fingerprints.withColumns({"free": F.lit(-1), "blocks": initial_masks})

    finalized = []
    while True:
        entries = (
            pending.selectExpr("fingerprint", "free", "explode(blocks) AS block")
            .selectExpr("fingerprint", "free & ~block AS free")
            .withColumn("shared", F.expr("fingerprint & ~free"))
        )
        sizes = entries.groupBy(*_BUCKET_KEY).count()
        oversized = stage(
            sizes.filter(F.col("count") > size_limit).select(*_BUCKET_KEY, block_masks)
        )
        if oversized.isEmpty():
            break
        joined = stage(join_lookup(entries, oversized, _BUCKET_KEY, "left"))
        finalized.append(joined.filter("blocks IS NULL").drop("blocks"))
        pending = joined.filter("blocks IS NOT NULL")

    entries = reduce(DataFrame.unionByName, finalized, entries)
    return (
        entries.join(entries.withColumnRenamed("fingerprint", "other"), _BUCKET_KEY)
        .filter(
            f"fingerprint < other AND bit_count(fingerprint ^ other) <= {max_distance}"
        )
        .select("fingerprint", "other")
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components formed by linking documents whose fingerprints differ in at
    most ``max_distance`` bits. Fingerprints are deduplicated before the search. Texts with no words
    are grouped like any others. Ids are only labels: rows are not linked by sharing an id, and
    ``component_id`` is null only if every id in the group is null.
    """
    members, groups = _fingerprint_and_group(
        documents, shingle_words, max_distance, id_column, text_column
    )
    ids = members.select("document.id", "fingerprint")
    component_ids = groups.select(
        "fingerprint", F.col("first.id").alias("component_id")
    )
    return join_lookup(ids, component_ids, ["fingerprint"]).withColumnRenamed(
        "id", id_column
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`group_near_duplicates`, preserving all columns.

    The row with the smallest id is kept, with null ids sorting last. Ties are broken by text hash,
    then arbitrarily among rows with the same id and text. Most texts without duplicates avoid a
    shuffle.
    """
    members, groups = _fingerprint_and_group(
        documents, shingle_words, max_distance, id_column, text_column
    )
    canonical = groups.filter("leads_group").selectExpr(
        "first AS document", "true AS stays"
    )
    key_counts = members.groupBy("document").count().join(canonical, "document", "left")
    duplicates = stage(key_counts.filter("count > 1 OR stays IS NULL"))

    join_key = unused_column_name(documents, "key")
    keyed = documents.withColumn(join_key, document_key(id_column, text_column))
    unmatched, candidates = split_by_bloom_filter(keyed, join_key, duplicates)
    keys_to_drop = duplicates.filter("stays IS NULL").select(
        F.col("document").alias(join_key)
    )
    deduplicated = candidates.dropDuplicates([join_key]).join(
        keys_to_drop, join_key, "left_anti"
    )
    return unmatched.unionByName(deduplicated).drop(join_key)


def _fingerprint_and_group(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Map documents to fingerprints, and fingerprints to their canonical document (``first``)."""
    members = stage(
        documents.select(
            document_key(id_column, text_column).alias("document"),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
    )
    nodes = stage(members.groupBy("fingerprint").agg(F.min("document").alias("own")))
    components = min_member_per_component(
        nodes, find_hamming_pairs(nodes, max_distance)
    )
    groups = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    canonical_key = F.coalesce("first_of_group", "own")
    is_canonical = canonical_key == F.col("own")
    return members, stage(
        groups.select(
            "fingerprint",
            canonical_key.alias("first"),
            is_canonical.alias("leads_group"),
        )
    )
