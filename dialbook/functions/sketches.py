"""Distinct counts from HyperLogLog sketches, with a standard error of about 0.8 percent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialbook.functions.nulls import all_not_null

_HLL_LG_CONFIG_K = 14


def distinct_sketch(*columns: str) -> Column:
    """Aggregate combinations of ``columns`` into an HLL sketch, skipping any that contain a null.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(all_not_null(columns), F.xxhash64(*columns)), _HLL_LG_CONFIG_K
    )


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the number of distinct values in a sketch.

    An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself
    makes the estimate order-independent.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
