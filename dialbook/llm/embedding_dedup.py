"""Embedding deduplication using learned binary codes, multi-index hashing and exact reranking."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialbook.llm.batches import iter_slices
from dialbook.llm.binary_codes import BinaryCoder, fit_coder, to_unit_vectors
from dialbook.llm.groups import min_member_per_component
from dialbook.operators.joins import join_lookup
from dialbook.workspace import stage

_BUCKET_KEY = ["table", "block", "length"]
# Buckets are split into partitions. Each tile compares the vectors of one pair of partitions.
_TILE_KEY = [*_BUCKET_KEY, "one_part", "other_part"]
_VECTORS_PER_BUCKET = 256
# Blocks kept with each code during candidate retrieval, to skip pairs seen in an earlier table.
_CARRIED_BLOCKS = 8


def group_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.998,
    sample_size: int = 2048,
    tile_vectors: int = 1024,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (its group's smallest id) and ``kept``.

    Two vectors are candidates if their codes share a block in any hash table and are within a
    Hamming radius. They are linked if their double-precision cosine similarity is at least
    ``min_cosine``. Block size and the number of hash tables grow with the input, keeping recall
    constant. Only vectors with a candidate are shuffled for comparison. Pairs are counted but never
    emitted.

    Identical vectors are linked without comparison, as are members of a large, dense cluster of
    near-duplicates whose distance from its centre guarantees a match. Vectors that are null, empty
    or zero, or contain a null or non-finite value, are never linked, nor are vectors of different
    lengths. Ids are only labels: duplicate rows count as links, and ``kept`` is true when a row's
    id equals its ``component_id``. ``component_id`` is null only if every id in the group is null.
    Empty input returns an empty result.

    :param recall: target recall for pairs whose similarity is exactly ``min_cosine``.
    :param sample_size: maximum number of vectors used to train the coder. All rows are indexed.
    :param tile_vectors: larger buckets are split into partitions of about this size, and each pair
        of partitions is compared in a separate task.
    """
    vector = F.col(vector_column)
    vector_hash = F.struct(
        F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b")
    )
    rows = embeddings.select(
        F.col(id_column).alias("id"),
        F.when(_is_finite_nonzero(vector), vector_hash).alias("identity"),
        vector.alias("vector"),
    )
    distinct = stage(
        rows.filter("identity IS NOT NULL")
        .groupBy("identity")
        .agg(
            F.first("vector").alias("vector"),
            F.min("id").alias("own"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    matches = distinct.selectExpr("node", "0L AS links", "node AS leader")
    if count := distinct.count():
        sample = (
            distinct.orderBy("identity").limit(sample_size).select("vector").toArrow()
        )
        num_buckets = count / _VECTORS_PER_BUCKET
        coder = fit_coder(
            sample["vector"].combine_chunks(), num_buckets, min_cosine, recall, seed
        )
        matches = stage(
            _find_similar_vectors(distinct, coder, min_cosine, tile_vectors)
        )

    component_lookup = (
        distinct.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(
            min_member_per_component(
                distinct["node", "own"], matches["node", "leader"]
            ),
            "node",
            "left",
        )
        .selectExpr(
            "identity",
            "zeroifnull(links) + copies - 1 AS links",
            "coalesce(first_of_group, own) AS first",
        )
    )
    component_id = F.coalesce("first", "id")
    return join_lookup(
        stage(rows.drop("vector")), stage(component_lookup), ["identity"], "left"
    ).select(
        F.col("id").alias(id_column),
        F.zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _find_similar_vectors(
    vectors: DataFrame, coder: BinaryCoder, min_cosine: float, tile_size: int
) -> DataFrame:
    """Return each linked ``node``, its ``links`` and a connected ``leader`` per tile or cluster."""
    broadcast_coder = vectors.sparkSession.sparkContext.broadcast(tuple(coder))
    radius = coder.radius

    @F.arrow_udf("struct<code array<bigint>, blocks array<int>, crowd bigint>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, 2**17):
                code, blocks, cluster_ids = BinaryCoder(*broadcast_coder.value).encode(
                    chunk
                )
                fields = [_to_list_array(code), _to_list_array(blocks), cluster_ids]
                yield pa.StructArray.from_arrays(fields, ["code", "blocks", "crowd"])

    def retrieve(tile: pa.Table) -> pa.Table:
        left, right = _find_candidate_pairs(tile, radius)
        return tile.select([*_TILE_KEY, "part", "node"]).take(np.union1d(left, right))

    def rerank(tile: pa.Table) -> pa.Table:
        left, right = _find_candidate_pairs(tile, radius)
        unit_vectors = to_unit_vectors(
            tile["vector"].combine_chunks(), tile["length"][0].as_py()
        )
        is_link = (unit_vectors @ unit_vectors.T)[left, right] >= min_cosine
        return _summarize_links(tile, left[is_link], right[is_link])

    coded = vectors.select("node", "copies", "vector", encode("vector").alias("coded"))
    coded = stage(
        coded.selectExpr(
            "node", "copies", "vector", "size(vector) AS length", "coded.*"
        )
    )
    tiles = _tiles(coded, tile_size)
    candidates = tiles.groupBy(*_TILE_KEY).applyInArrow(
        retrieve, tiles[[*_TILE_KEY, "part", "node"]].schema
    )
    candidate_vectors = candidates.join(coded.drop("length"), "node")
    matches = candidate_vectors.groupBy(*_TILE_KEY).applyInArrow(
        rerank, "node bigint, links bigint, leader bigint"
    )

    members = coded.filter("crowd > 0").select("crowd", "node", "copies")
    cluster_stats = members.groupBy("crowd").agg(
        F.sum("copies").alias("n"), F.min("node").alias("first")
    )
    members_with_stats = join_lookup(members, stage(cluster_stats), ["crowd"])
    return matches.union(members_with_stats.selectExpr("node", "n - copies", "first"))


def _tiles(coded: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each node's code to every tile that includes its bucket partition (``part``).

    The last partitions are reserved for the bucket's largest dense cluster (``crowd``) and are
    never paired with each other.
    """
    entries = coded.select(
        "node",
        "code",
        "crowd",
        "length",
        F.slice("blocks", 1, _CARRIED_BLOCKS).alias("blocks"),
        F.posexplode("blocks").alias("table", "block"),
    )
    oversized_buckets = (
        entries.groupBy(*_BUCKET_KEY, "crowd")
        .agg(F.count("*").alias("n"), F.count_if(F.col("crowd") > 0).alias("members"))
        .groupBy(*_BUCKET_KEY)
        .agg(
            F.sum("n").alias("n"), F.max(F.struct("members", "crowd")).alias("largest")
        )
        .filter(F.col("n") > tile_size)
        .selectExpr(
            *_BUCKET_KEY,
            "nullif(largest.crowd, 0) AS largest_crowd",
            f"ceil((n - largest.members) / {tile_size}) AS loose_parts",
            f"ceil(largest.members / {tile_size}) AS crowd_parts",
        )
    )
    regular_parts = F.coalesce("loose_parts", F.lit(1))
    cluster_parts = F.zeroifnull("crowd_parts")
    in_largest_cluster = F.col("crowd") == F.col("largest_crowd")
    salt = F.xxhash64("node")
    part = F.when(
        in_largest_cluster, regular_parts + F.pmod(salt, cluster_parts)
    ).otherwise(F.pmod(salt, regular_parts))
    num_partners = F.when(in_largest_cluster, regular_parts).otherwise(
        regular_parts + cluster_parts
    )
    partner = F.explode(
        F.when(num_partners > 0, F.sequence(F.lit(0), num_partners - 1))
    )
    return (
        join_lookup(entries, stage(oversized_buckets), _BUCKET_KEY, "left")
        .select(*entries.columns, part.alias("part"), partner.alias("partner"))
        .withColumn("one_part", F.least("part", "partner"))
        .withColumn("other_part", F.greatest("part", "partner"))
        .drop("partner")
    )


def _find_candidate_pairs(tile: pa.Table, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs within the Hamming ``radius``, excluding those counted elsewhere."""
    parts = tile["part"].to_numpy()
    code = _to_matrix(tile["code"])
    blocks = _to_matrix(tile["blocks"])
    table, left_part, right_part = (
        tile[name][0].as_py() for name in ("table", *_TILE_KEY[-2:])
    )
    left, right = np.flatnonzero(parts == left_part), np.flatnonzero(
        parts == right_part
    )
    words = code.view(np.uint64).T
    is_candidate = (
        sum(np.bitwise_count(word[left, None] ^ word[right]) for word in words)
        <= radius
    )
    cluster_ids = tile["crowd"].to_numpy()
    is_candidate &= (cluster_ids[left, None] != cluster_ids[right]) | (
        cluster_ids[right] == 0
    )
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if left_part == right_part else is_candidate
    )
    left, right = left[rows], right[columns]
    for block in blocks.T[:table]:
        is_new = block[left] != block[right]
        left, right = left[is_new], right[is_new]
    return left, right


def _summarize_links(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate a tile's links into one row per linked node, with its link count and root node."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    while ((left_roots := roots[left]) != (right_roots := roots[right])).any():
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.table(
        {"node": nodes, "links": link_counts, "leader": nodes[roots]}
    ).filter(link_counts > 0)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)
