"""Joins that handle skewed keys.

If a side is within the session's broadcast threshold, Spark is left to broadcast it. Otherwise a
salted shuffle join is used: hot key rows are spread across salts and their matches are replicated.
Adaptive query execution isn't enough, as it splits a skewed join only if both sides come directly
from a shuffle, which isn't the case for a lookup that was just grouped on the join key.

The salt is derived from the whole row, which blocks predicate pushdown and column pruning.
Filter and select before these joins, not after.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.functions.nulls import all_not_null
from dialbook.operators.skew import find_hot_keys, salt
from dialbook.session import fits_broadcast, shuffle_partitions
from dialbook.workspace import stage_if_large

# Each hot key is split into salt buckets no larger than this fraction of an average task.
_TASK_FRACTION = 0.1


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` of any size that has few rows per key.

    :param how: 'inner', 'left', 'left_semi' or 'left_anti'. For semi and anti joins, the lookup
        may contain any number of duplicate keys.
    :param null_safe: whether null keys match each other.
    :param keys_from: source for hot key detection if ``df`` is expensive to compute twice: a scan
        or a materialized DataFrame with a similar key distribution.
    :return: the columns of ``df``, followed by the lookup's non-key columns.
    """
    if fits_broadcast(lookup):
        return _join(df, lookup, on, how, null_safe)

    keys = df if keys_from is None else keys_from
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*on).distinct()
    if how in ("inner", "left_semi") and not null_safe:
        keys = keys.filter(all_not_null(on))
    if hot_keys := find_hot_keys(keys, on):
        df, lookup = _salt_hot_keys(df, lookup, on, hot_keys, "_salt")
        on = [*on, "_salt"]
    return _join(df, lookup, on, how, null_safe).drop("_salt")


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates, broadcasting them if small. Null keys match."""
    return join_lookup(df, stage_if_large(summary), on, how, null_safe=True)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_keys_from: DataFrame | None = None,
) -> DataFrame:
    """Inner join two DataFrames that may have hot keys on either or both sides.

    :param right_keys_from: like ``keys_from`` in :func:`join_lookup`, for the right side.
    """
    salt_cols = []
    if not (fits_broadcast(left) or fits_broadcast(right)):
        right_keys = right if right_keys_from is None else right_keys_from
        if hot_keys := find_hot_keys(left.filter(all_not_null(on)), on):
            salt_cols.append("_left_salt")
            left, right = _salt_hot_keys(left, right, on, hot_keys, "_left_salt")
        if hot_keys := find_hot_keys(right_keys.filter(all_not_null(on)), on):
            salt_cols.append("_right_salt")
            right, left = _salt_hot_keys(right, left, on, hot_keys, "_right_salt")
    return _join(left, right, [*on, *salt_cols], "inner", null_safe=False).drop(
        *salt_cols
    )


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    hot_keys: Mapping[int, float],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot key rows of ``skewed_df`` and replicate matching ``other_df`` rows per salt."""
    num_partitions = shuffle_partitions(skewed_df.sparkSession)
    hashes_by_salt_count = defaultdict(list)
    for hash_value, share in hot_keys.items():
        hashes_by_salt_count[
            2 ** math.ceil(math.log2(share * num_partitions / _TASK_FRACTION))
        ].append(hash_value)
    # Equal numbers of different types hash differently, so cast to make both sides agree on hot keys.
    types = {field.name: field.dataType for field in skewed_df.schema.toNullable()}
    key_hash = F.xxhash64(*[F.col(name).try_cast(types[name]) for name in on])
    salt_count = F.lit(1)
    for count, hashes in hashes_by_salt_count.items():
        salt_count = F.when(key_hash.isin(hashes), count).otherwise(salt_count)
    return (
        skewed_df.withColumn(
            salt_col, F.when(salt_count > 1, salt(skewed_df, salt_count)).otherwise(0)
        ),
        other_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))),
    )


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    right_aliases = {key: f"_other_{key}" for key in on}
    equality_op = "<=>" if null_safe else "="
    condition = F.expr(
        " AND ".join(f"`{key}` {equality_op} `{right_aliases[key]}`" for key in on)
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
