"""Benchmark contamination detection using only built-in Spark functions.

1. Split items and documents into word windows sized to the items, and SimHash each window.
2. Use a multi-index on fingerprint blocks to find all window pairs within a Hamming radius.
3. For each pair, extract a passage of the item's length and compute its exact similarity.
4. Edits can push every window outside the radius, so also compare the passages around an item's
   anchors: a set of shingles of which any similar passage must contain at least one.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialbook.llm.rows import document_key, join_findings
from dialbook.llm.window_fingerprints import WINDOW_SIZES, with_window_fingerprints
from dialbook.operators.joins import join_lookup
from dialbook.workspace import stage

_BLOCKS, _BLOCK_BITS = 4, 16
# Floating-point tolerance: bounds and similarity sum weights in different orders; ties must pass.
_EPSILON = 1e-9


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    max_distance: int = 7,
    index_rows: int = 1_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag, the highest ``similarity`` and the matching ``passages``.

    Words are lowercased runs of letters, marks and digits. An item's window size is its length
    rounded down to one of ``WINDOW_SIZES``, and overlapping windows cover the whole item. Documents
    get a window of each such size at every word. Every pair within ``max_distance`` bits is found,
    so verbatim matches are never missed. Any other passage of the item's length that reaches
    ``min_similarity`` is also found, because it contains one of the item's anchors. When
    ``min_similarity`` is 0, which any text satisfies, candidates come from fingerprints only.

    Similarity is the fraction of the item's shingle weight contained in the passage. Weights are
    TF-IDF: they increase with frequency in the item and decrease with the number of items sharing
    the shingle, so template text contributes little. Items shorter than a shingle must match fully.

    ``passages`` holds the best passage per matched item, with ties going to the earliest:
    zero-based ``first_word``, ``n_words``, ``item_id`` and ``similarity``. Clean documents have no
    passages and a similarity of 0. Null texts and texts without words never match, on either side.
    Items with identical words are deduplicated, keeping the smallest id. Rows with duplicate or
    null ids are evaluated on their own text. If the benchmark is empty, every document is clean.

    :param benchmark: DataFrame with ``item_id`` and ``text`` columns.
    :param index_rows: number of index entries (five numbers each) to broadcast at once. A larger
        index is probed in chunks, with one scan per chunk; windows are never shuffled.
    """
    key = document_key(id_column, text_column)
    texts = documents.select(
        key.alias("document"), _extract_words(text_column).alias("words")
    )
    items = stage(_prepare_benchmark_items(benchmark))
    item_weights = stage(_compute_shingle_weights(items, shingle_words))
    candidates = join_lookup(
        _find_candidate_passages(texts, items, max_distance, index_rows),
        item_weights,
        ["item"],
    )
    if min_similarity > 0:
        threshold = min_similarity - _EPSILON
        anchors = _select_anchor_shingles(item_weights, shingle_words, threshold)
        spans = _extract_anchor_spans(texts, anchors, shingle_words, index_rows)
        anchor_passages = _split_into_passages(
            join_lookup(spans, item_weights, ["item"]), shingle_words, threshold
        )
        candidates = candidates.unionByName(anchor_passages.select(candidates.columns))

    # Round so that floating-point error cannot push an exact 4/5 match just below 0.8.
    scored = candidates.withColumn("held", _build_shingles(shingle_words)).selectExpr(
        "*",
        """round(aggregate(weights, 0D, (sum, each) ->
            sum + each.weight * size(array_intersect(each.shingles, held))
        ) / total_weight, 12) AS similarity""",
    )
    passage = F.struct(
        "first_word", F.size("words").alias("n_words"), "item_id", "similarity"
    )
    best_passages = (
        scored.groupBy("document", "item")
        .agg(
            F.min_by(passage, F.struct(-F.col("similarity"), passage)).alias("passage")
        )
        .filter(F.col("passage.similarity") >= min_similarity)
    )
    findings = best_passages.groupBy("document").agg(
        F.max("passage.similarity").alias("similarity"),
        F.sort_array(F.collect_list("passage")).alias("passages"),
    )

    def summarize_finding(finding: Column) -> Column:
        return F.struct(
            finding.isNotNull().alias("contaminated"),
            F.zeroifnull(finding["similarity"]).alias("similarity"),
            F.coalesce(finding["passages"], F.array()).alias("passages"),
        )

    return join_findings(documents, key, stage(findings), summarize_finding)


def _extract_words(text_column: str) -> Column:
    return F.regexp_extract_all(F.lower(text_column), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _build_shingles(size: int) -> Column:
    """Build shingles from the ``words`` column. Fewer than ``size`` words form one shingle."""
    word_exprs = ", ".join(f"get(words, n + {offset})" for offset in range(size))
    starts = f"sequence(0, greatest(size(words) - {size}, 0))"
    return F.expr(f"transform({starts}, n -> concat_ws(' ', {word_exprs}))")


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate items by ``words``, with ``item_id``, an ``item`` key and ``window_size``."""
    eligible_sizes = F.filter(
        F.lit(list(WINDOW_SIZES)), lambda size: size <= F.size("words")
    )
    return (
        benchmark.select("item_id", _extract_words("text").alias("words"))
        .filter("size(words) > 0")
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumns(
            {"item": F.xxhash64("words"), "window_size": F.array_max(eligible_sizes)}
        )
    )


def _with_block_keys(windows: DataFrame) -> DataFrame:
    """Explode windows by block, packing size, block index and block bits into a join ``key``."""
    bits = f"shiftright(fingerprint, block * {_BLOCK_BITS}) & {2**_BLOCK_BITS - 1}"
    key = F.expr(
        f"shiftleft(bigint(size * {_BLOCKS} + block), {_BLOCK_BITS}) | ({bits})"
    )
    return windows.withColumn("block", F.explode(F.lit([*range(_BLOCKS)]))).withColumn(
        "key", key
    )


def _build_index(items: DataFrame, sizes: list[int], max_distance: int) -> DataFrame:
    """Index item windows under every key needed to match windows within ``max_distance``.

    A matching window has at least one block that differs by at most ``max_distance // _BLOCKS``
    bits. The index enumerates those variants, so a document window needs only one lookup per block.
    """
    flip_masks = [
        sum(2**bit for bit in bits)
        for count in range(max_distance // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    ]
    windows = with_window_fingerprints(items, sizes).filter(
        "size = window_size AND (start % (size div 8 + 1) = 0 OR start + size = size(words))"
    )
    return (
        _with_block_keys(windows)
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .selectExpr(
            "key ^ flip AS key",
            "fingerprint AS item_fingerprint",
            "item",
            "start AS words_before",
            "size(words) AS item_words",
        )
    )


def _find_candidate_passages(
    texts: DataFrame, items: DataFrame, max_distance: int, index_rows: int
) -> DataFrame:
    """Return fingerprint matches as ``document``, ``item``, ``first_word`` and ``words``."""
    size_rows = items.select("window_size").distinct().collect()
    sizes = sorted(size for (size,) in size_rows) or [WINDOW_SIZES[0]]
    probes = _with_block_keys(with_window_fingerprints(texts, sizes))

    def extract_passages(pairs: DataFrame) -> DataFrame:
        matches = pairs.filter(
            f"bit_count(fingerprint ^ item_fingerprint) <= {max_distance}"
        )
        aligned = matches.withColumn(
            "first_word", F.expr("greatest(start - words_before, 0)")
        )
        return aligned.withColumn(
            "words", F.expr("slice(words, first_word + 1, item_words)")
        )

    return _probe_index(
        probes, _build_index(items, sizes, max_distance), index_rows, extract_passages
    )


def _probe_index(
    probes: DataFrame,
    index: DataFrame,
    index_rows: int,
    extract: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join on ``key`` and stage distinct ``document``, ``item``, ``first_word``, ``words`` rows.

    :param extract: slices each joined pair's ``words`` to the range starting at ``first_word``.
    """
    index = stage(index)
    num_chunks = max(1, math.ceil(index.count() / index_rows))

    def probe_chunk(chunk: int) -> DataFrame:
        entries = index.filter(
            F.pmod(F.xxhash64(*index.columns), F.lit(num_chunks)) == chunk
        )
        matches = extract(probes.join(F.broadcast(entries), "key"))
        return stage(
            matches.select("document", "item", "first_word", "words").distinct()
        )

    return reduce(DataFrame.unionByName, map(probe_chunk, range(num_chunks)))


def _select_anchor_shingles(
    item_weights: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Select each item's top-weighted shingles until the rest cannot reach ``threshold``.

    Anchors are hashed into ``key``. Ties go to longer shingles, which are rarer. Items shorter than
    a shingle need no anchors because they must match fully.
    """
    cumulative_window = Window.partitionBy("item").orderBy(
        "weight", F.length("shingle"), "shingle"
    )
    return (
        item_weights.filter(F.col("item_words") >= shingle_words)
        .select("item", "item_words", "total_weight", F.inline("weights"))
        .withColumn("shingle", F.explode("shingles"))
        .withColumn(
            "reached", F.sum("weight").over(cumulative_window) / F.col("total_weight")
        )
        .filter(F.col("reached") >= threshold)
        .select(F.xxhash64(F.split("shingle", " ")).alias("key"), "item", "item_words")
    )


def _extract_anchor_spans(
    texts: DataFrame, anchors: DataFrame, shingle_words: int, index_rows: int
) -> DataFrame:
    """Extract three item lengths of ``words`` per anchor, covering all passages that contain it.

    Spans start at multiples of the item length, so neighbouring anchors share a span.
    """
    starts = (
        f"explode(sequence(0, greatest(size(words) - {shingle_words}, 0))) AS start"
    )
    word_exprs = ", ".join(
        f"get(words, start + {offset})" for offset in range(shingle_words)
    )
    probes = texts.selectExpr("*", starts).withColumn(
        "key", F.expr(f"xxhash64({word_exprs})")
    )

    def extract_spans(pairs: DataFrame) -> DataFrame:
        first_word = F.expr("greatest(start - start % item_words - item_words, 0)")
        aligned = pairs.withColumn("first_word", first_word)
        return aligned.withColumn(
            "words", F.expr("slice(words, first_word + 1, 3 * item_words)")
        )

    return _probe_index(probes, anchors, index_rows, extract_spans)


def _split_into_passages(
    spans: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Split each span into the passages whose similarity to the item could reach ``threshold``.

    The earliest top-scoring passage either ends on one of the item's shingles or starts the text;
    otherwise it could shift left without lowering its score. Counting every occurrence of a
    repeated shingle gives an upper bound on the similarity.
    """
    num_shingles = f"(item_words - {shingle_words - 1})"
    shingle_weights = """transform(held, shingle -> aggregate(weights, 0D, (sum, each) ->
        sum + if(array_contains(each.shingles, shingle), each.weight, 0D)
    ))"""
    ends = "filter(sequence(0, size(worth) - 1), n -> worth[n] > 0)"
    starts = (
        f"array_distinct(transform({ends}, n -> greatest(n + 1 - {num_shingles}, 0)))"
    )
    upper_bound = f"aggregate(slice(worth, n + 1, {num_shingles}), 0D, (sum, each) -> sum + each) / total_weight"
    return (
        spans.withColumn("held", _build_shingles(shingle_words))
        .withColumn("worth", F.expr(shingle_weights))
        .withColumn(
            "start",
            F.expr(f"explode(filter({starts}, n -> {upper_bound} >= {threshold}D))"),
        )
        .withColumn("first_word", F.expr("first_word + start"))
        .withColumn("words", F.expr("slice(words, start + 1, item_words)"))
    )


def _compute_shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Group each item's distinct shingles by TF-IDF into ``weights``, and add ``total_weight``."""
    item_columns = ["item", "item_id", "item_words"]
    with_length = items.withColumn("item_words", F.size("words"))
    shingles = with_length.select(
        *item_columns, F.explode(_build_shingles(shingle_words)).alias("shingle")
    )
    term_counts = stage(shingles.groupBy(*item_columns, "shingle").count())
    item_counts = term_counts.groupBy("shingle").agg(F.count("*").alias("items"))
    weight = F.col("count") * F.log1p(F.lit(items.count()) / F.col("items"))
    return (
        join_lookup(term_counts, item_counts, ["shingle"])
        .groupBy(*item_columns, weight.alias("weight"))
        .agg(F.collect_list("shingle").alias("shingles"))
        .groupBy(*item_columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("weight", "shingles"))).alias(
                "weights"
            )
        )
        .selectExpr(
            "*",
            "aggregate(weights, 0D, (sum, each) -> sum + each.weight * size(each.shingles))"
            " AS total_weight",
        )
    )
