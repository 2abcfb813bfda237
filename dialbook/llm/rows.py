"""Helpers for adding result columns to DataFrames with any schema and null or duplicate ids."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialbook.session import fits_broadcast

# Maximum Bloom filter size in 64-bit words (32 MB including their indices) and keys per word.
_FILTER_WORDS, _MOST_KEYS_PER_WORD = 2**21, 32


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_{base_name}_{suffix}") not in existing
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    temp_column = unused_column_name(df, "fields")
    nested = df.withColumn(temp_column, struct)
    fields = nested.schema[temp_column].dataType.names
    return nested.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that identifies documents despite duplicate or null ids.

    The key sorts by id, nulls last. Rows with the same id and text are duplicates of one document
    and share a key.
    """
    return F.struct(
        F.isnull(id_column).alias("lacks_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )


def split_by_bloom_filter(
    df: DataFrame, key: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is definitely not in ``keys`` and candidate matches.

    This lets most rows skip the shuffle of an exact join. A size-capped blocked Bloom filter is
    broadcast, so ``df`` is not shuffled. If the keys would saturate it, all rows are candidates.

    :param keys: a materialized table with the keys in its first column.
    """
    if keys.count() > _FILTER_WORDS * _MOST_KEYS_PER_WORD:
        return df.limit(0), df

    def hash_key(column: str) -> tuple[Column, Column]:
        hash_exprs = [f"xxhash64({seed}, `{column}`)" for seed in range(3)]
        bits = " | ".join(
            f"shiftleft(1L, int({hash_expr} & 63))" for hash_expr in hash_exprs[1:]
        )
        return F.expr(f"pmod({hash_exprs[0]}, {_FILTER_WORDS})"), F.expr(bits)

    word_column = unused_column_name(df, "word")
    mask_column = unused_column_name(df, "mask")
    (build_word, build_bits), (probe_word, probe_bits) = hash_key(
        keys.columns[0]
    ), hash_key(key)
    bloom_filter = keys.groupBy(build_word.alias(word_column)).agg(
        F.bit_or(build_bits).alias(mask_column)
    )
    probed = df.join(
        F.broadcast(bloom_filter), probe_word == F.col(word_column), "left"
    )
    is_candidate = probe_bits.bitwiseAND(F.col(mask_column)).eqNullSafe(probe_bits)
    return probed.filter(~is_candidate).drop(word_column, mask_column), probed.filter(
        is_candidate
    ).drop(word_column, mask_column)


def join_findings(
    df: DataFrame,
    key: Column,
    findings: DataFrame,
    build_fields: Callable[[Column], Column],
    are_rare: bool = True,
) -> DataFrame:
    """Left join ``findings`` to ``df`` and add columns derived from each row's finding.

    :param findings: a materialized table whose first column is a unique join key. Materializing it
        ensures it is broadcast only when small and lets Spark split skewed join keys.
    :param build_fields: builds the struct of new columns from a row's finding, which may be null.
    :param are_rare: whether most rows have no finding, making it worthwhile to prefilter the join.
    """
    join_key = unused_column_name(df, "key")
    finding_column = unused_column_name(df, "finding")
    lookup = findings.select(
        F.col(findings.columns[0]).alias(join_key), F.struct("*").alias(finding_column)
    )
    keyed = df.withColumn(join_key, key)
    if are_rare and not fits_broadcast(findings):
        unmatched, candidates = split_by_bloom_filter(keyed, join_key, findings)
        joined = unmatched.unionByName(
            candidates.join(lookup, join_key, "left"), allowMissingColumns=True
        )
    else:
        joined = keyed.join(lookup, join_key, "left")
    return with_struct_fields(joined, build_fields(F.col(finding_column))).drop(
        join_key, finding_column
    )
