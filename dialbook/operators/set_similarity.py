"""An exact Jaccard self-join by prefix filtering (Chaudhuri et al., 2006; Wang et al., 2012).

Sort each set's elements by ascending frequency. Two sets that share ``m`` elements must then share
``k`` of them in the prefixes that exclude the last ``m - k`` elements of each. Only sets with such
a signature in common become candidate pairs. Frequent elements sort last, outside the prefix, so
they don't generate candidates.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialbook.operators.joins import join_lookup, join_many_to_many
from dialbook.operators.running import running_sum, with_running_aggregates
from dialbook.workspace import stage

# Sets up to this size use multi-element signatures, which are more selective.
# Larger sets would generate too many of those, and have more rare elements to filter on.
_SMALL_SET_SIZE = 16
_MAX_SIGNATURE_WIDTH = 3


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find all pairs of sets with at least ``min_size`` elements and ``threshold`` similarity.

    :param members: distinct ``set`` and ``element`` rows. Sets are never collected in full.
    :return: pairs with ``set`` < ``other_set``, their ``shared`` element count and ``similarity``.
    """
    ranked = _order_by_rarity(stage(members), min_size)
    min_overlap = math.ceil(2 * threshold / (1 + threshold) * min_size)
    signatures = stage(
        _build_signatures(ranked, threshold, min(min_overlap, _MAX_SIGNATURE_WIDTH))
    )

    size = F.col("size")
    other_size = F.col("other_size")
    overlap = F.col("shared")
    larger_sets = signatures.filter("leads").selectExpr(
        "signature", "set other_set", "size other_size"
    )
    candidates = stage(
        join_many_to_many(signatures.drop("leads"), larger_sets, ["signature"])
        .filter(F.struct(size, "set") < F.struct(other_size, "other_set"))
        .filter(size >= _ceil_fraction(other_size, threshold))
        .drop("signature")
        .distinct()
    )

    elements = ranked.select("set", "element")
    union_size = size + other_size - overlap
    return (
        join_lookup(elements, candidates, ["set"])
        .join(elements.toDF("other_set", "element"), ["other_set", "element"])
        .groupBy(candidates.columns)
        .agg(F.count("*").alias("shared"))
        .filter(overlap >= _ceil_fraction(union_size, threshold))
        .select(
            F.least("set", "other_set").alias("set"),
            F.greatest("set", "other_set").alias("other_set"),
            overlap,
            (overlap / union_size).alias("similarity"),
        )
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``count`` times ``fraction``, rounded up."""
    return F.ceil(count * fraction.numerator / fraction.denominator)


def _order_by_rarity(members: DataFrame, min_size: int) -> DataFrame:
    """Drop sets below ``min_size``; add the set ``size`` and a 0-based rarity rank, ``place``."""
    set_sizes = members.groupBy("set").agg(F.count("*").alias("size"))
    frequencies = members.groupBy("element").agg(F.count("*").alias("holders"))
    with_size = join_lookup(
        members, set_sizes.filter(F.col("size") >= min_size), ["set"]
    )
    with_frequency = join_lookup(with_size, frequencies, ["element"], keys_from=members)
    return with_running_aggregates(
        with_frequency,
        ["set"],
        ["holders", "element"],
        {"place": running_sum(F.lit(1))},
    )


def _build_signatures(ranked: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Build each set's signatures. ``leads`` flags those it uses as the larger set of a pair."""
    size, position = F.col("size"), F.col("place")
    max_unmatched = size - _ceil_fraction(size, threshold)
    single_element = ranked.filter(
        (size > int(_SMALL_SET_SIZE * threshold)) & (position <= max_unmatched)
    ).select(
        "set",
        size,
        F.xxhash64("element").alias("signature"),
        (size > _SMALL_SET_SIZE).alias("leads"),
    )
    multi_element = (
        ranked.filter((size <= _SMALL_SET_SIZE) & (position < max_unmatched + width))
        .groupBy("set", size)
        .agg(F.sort_array(F.collect_list(F.xxhash64("element"))).alias("rest"))
        .withColumn("signature", F.lit(0))
    )
    for _ in range(width):
        multi_element = multi_element.selectExpr(
            "*", "posexplode(rest) AS (step, element)"
        ).selectExpr(
            "set",
            "size",
            "xxhash64(signature, element) AS signature",
            "slice(rest, step + 2, size(rest)) AS rest",
        )
    return single_element.unionByName(
        multi_element.drop("rest").withColumn("leads", F.lit(True))
    )
